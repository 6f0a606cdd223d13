"""Default settings for a coat colour study. Jobs accept them as arguments."""

# The coat colours under study, and the two composite traits derived from them.
COLOURS = (
    "black",
    "liver_or_brown",
    "white",
    "red",
    "yellow",
    "grey_or_blue",
    "tan",
    "cream",
)
COMPOSITES = ("white_or_cream", "red_or_liver_or_brown_or_tan")

# Prefix and suffix of trait names in label columns, questions and file names.
LABEL_PREFIX = "Q243_"
LABEL_SUFFIX = "_coat_color"

# The genome assembly used in canonical variant ids.
GENOME_BUILD = "canFam4"

# QC thresholds: minor allele frequency, Hardy-Weinberg p-value, and the LD pruning window and r^2.
MIN_MAF = 0.0016
MIN_HWE_P = 1e-6
WINDOW_BASES = 1_000_000
MAX_R2 = 0.1

# Significance: the default threshold, the candidate thresholds for a sweep, and the smallest reported p-value.
P_THRESHOLD = 0.05
SWEEP_THRESHOLDS = (0.1, 0.05, 0.01, 0.001, 1e-4, 1e-5, 1e-6, 1e-7)
P_FLOOR = 1e-300

# The fraction of SNPs that each score selects for a consensus, and the size of top-N lists.
TOP_SHARE = 0.5
TOP_COUNT = 15

# The percentage of examples held out for testing, and the seed for all random operations.
TEST_PERCENT = 20
SEED = 42

# Approximate cap on the labelled rows from a trait's dataset files used to fit a classifier.
MAX_FIT_ROWS = 20_000
