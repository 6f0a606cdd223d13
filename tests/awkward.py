"""A small study covering the edge cases that its schemas allow.

All data is synthetic, including the deliberately corrupted files and lines.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np

from coatcast.functions.columns import label_column
from coatcast.settings import COLOURS, COMPOSITES
from tests.support import snp_id, write_table

COHORT_SIZE = 90
START_TIME = datetime(2025, 1, 31, 20, tzinfo=UTC)

EDGE_CASE_P_VALUES = [
    "NA",
    None,
    "",
    "0.05",
    "5E-2",
    "1",
    "1.0000001",
    "-0.01",
    ".01",
    "1.",
    "0.01 ",
    "0.01\n",
    "3.1e-412",
    "1e400",
    "0,03",
    "nan",
    "1e-07",
    "00.001",
    "1d",
    "٠.٠١",
]


def write_edge_case_study(folder: Path) -> None:
    rng = np.random.default_rng(7)
    variants = _variants(rng)
    dogs, panel = _dogs(rng), _make_panel()
    tables = {
        "variants": variants,
        "dogs": dogs,
        "phenotypes": _make_phenotypes(rng, dogs, variants),
        "filesets": _make_filesets(rng),
        "assoc_results": _make_results(rng, variants),
        "snp_list_lines": numbered_lines(_make_list_files(rng, variants)),
        "dataset_lines": numbered_lines(_make_dataset_files(rng, panel)),
        "panel_markers": panel,
        "lab_calls": _make_calls(rng, panel),
        "coat_answers": _make_answers(rng),
    }
    for name, rows in tables.items():
        write_table(
            folder, name, [rows[index] for index in rng.permutation(len(rows))], parts=3
        )


def numbered_lines(files: dict[str, list[str | None]]) -> list[dict]:
    """Flatten files into one row per line. A None entry simulates a missing line."""
    lines = [
        (path, line_no, line)
        for path, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
        if line is not None
    ]
    return [
        dict(zip(("line_id", "file_path", "line_no", "line"), (3 * i, *line)))
        for i, line in enumerate(lines)
    ]


def encode_bed(rows: list[list[int | None]], padding: int = 0) -> bytes:
    content = bytearray(b"\x6c\x1b\x01")
    for row in rows:
        codes = [{2: 0, None: 1, 1: 2, 0: 3}[call] for call in row] + [padding] * (
            -len(row) % 4
        )
        content += bytes(
            sum(codes[offset + k] << 2 * k for k in range(4))
            for offset in range(0, len(codes), 4)
        )
    return bytes(content)


def _random_choice(rng: np.random.Generator, values: list):
    return values[rng.integers(len(values))]


def _variants(rng: np.random.Generator) -> list[dict]:
    rows = []

    def add_variant(
        chrom: str, pos: int, calls, ref: str = "A", alt: str = "G"
    ) -> None:
        variant_no = (len(rows) * 7919) % 1009 * 10**10 - 5
        calls = [None if call is None else int(call) for call in calls]
        site = dict(
            variant_no=variant_no,
            chrom=chrom,
            pos=pos,
            snp=".",
            ref_allele=ref,
            alt_allele=alt,
        )
        rows.append(site | {"dosages": calls})

    def sample_calls(allele_frequency: float) -> np.ndarray:
        return rng.binomial(2, allele_frequency, COHORT_SIZE)

    def add_noise(calls: np.ndarray, noise_rate: float) -> np.ndarray:
        return np.where(rng.random(COHORT_SIZE) < noise_rate, sample_calls(0.35), calls)

    def inject_invalid_calls(calls: np.ndarray) -> list:
        return [
            (
                _random_choice(rng, [None, 3, -1, -128, 127])
                if rng.random() < 0.04
                else call
            )
            for call in calls
        ]

    # An LD chain that crosses bin boundaries and the 32-bit limit, with gaps at and around the window size.
    calls, pos = sample_calls(0.4), 2**32 - 9_000_000
    for _ in range(60):
        add_variant("1", pos, inject_invalid_calls(calls))
        calls, pos = add_noise(calls, 0.35), pos + _random_choice(
            rng, [0, 1, 25_000, 100_000, 400_000, 1_000_000, 1_000_001]
        )
    # Data skew: a third of all variants are duplicates or near-duplicates at or near one site on a bin boundary.
    hotspot_calls = sample_calls(0.3)
    for index in range(60):
        add_variant(
            "2",
            8_000_000 - (index % 3 == 0) * index,
            hotspot_calls if index % 2 else add_noise(2 - hotspot_calls, 0.1),
        )
    for index in range(40):
        add_variant(
            _random_choice(rng, ["2", "X", "un known"]),
            6_500_000 + 90_000 * index,
            inject_invalid_calls(sample_calls(rng.uniform(0.02, 0.9))),
        )
    add_variant("X", 70_000_000, 2 - hotspot_calls)
    add_variant("1", 0, hotspot_calls)
    add_variant("1", 2**50, sample_calls(0.5))
    add_variant("38", 5, sample_calls(0.5))
    for call in (None, 0, 1, 2):
        add_variant("3", 1000 + len(rows), [call] * COHORT_SIZE)
    for calls in ([], [0, 2] * 45, [1], [0, 1, 2], [0] * 89 + [1]):
        add_variant("3", 1000 + len(rows), calls)
    add_variant("3", 900, sample_calls(0.4)[:37])
    add_variant("3", 901, [*sample_calls(0.4), 2, 2, 1])
    for ref, alt in (
        "a*",
        "A.",
        "A,",
        "é😀",
        ("AT", "A"),
        ("A", "C,G"),
        ("A", "T" * 4000),
        ("", "C"),
    ):
        add_variant("3", 500, inject_invalid_calls(sample_calls(0.3)), ref, alt)
    return rows


def _dogs(rng: np.random.Generator) -> list[dict]:
    iids = ["117", "NA", "007", "Ünï", 'a"b', "c,d", *map(str, range(200, 280))]
    slots = [
        *rng.permutation(COHORT_SIZE)[: len(iids) - 2].tolist(),
        COHORT_SIZE + 1,
        2**40,
    ]
    heights = [
        None,
        -9.0,
        float("nan"),
        float("inf"),
        *rng.normal(45, 9, len(iids) - 4).round(1).tolist(),
    ]
    return [
        dict(
            iid=iid,
            slot=slot,
            fid="L1",
            father="0",
            mother="0",
            sex=slot % 3,
            height_cm=height,
        )
        for iid, slot, height in zip(iids, slots, heights)
    ]


def _make_phenotypes(
    rng: np.random.Generator, dogs: list[dict], variants: list[dict]
) -> list[dict]:
    def sample_label(trait_index: int, trait: str, slot: int) -> int | None:
        if trait in ("cream", "tan"):
            return {"cream": None, "tan": 1}[trait]
        if rng.random() < 0.08:
            return _random_choice(rng, [None, -9, 2])
        return int(
            rng.random()
            < {0: 0.05, 1: 0.6, 2: 0.95}.get(
                variants[9 * trait_index]["dosages"][slot % COHORT_SIZE], 0.5
            )
        )

    samples = [(dog["iid"], dog["slot"]) for dog in dogs[:40] + dogs[44:] + dogs[:9]]
    samples += [(iid, 0) for iid in (None, "0117", "117 ", "", "7", "tab\tbed")]
    traits = list(enumerate(COLOURS + COMPOSITES))
    return [
        {"iid": iid}
        | {label_column(t).lower(): sample_label(i, t, slot) for i, t in traits}
        for iid, slot in samples
    ]


def _make_filesets(rng: np.random.Generator) -> list[dict]:
    rows = []

    def add_fileset(
        variant_count: int,
        dog_count: int,
        delimiter: str = "\t",
        line_ending: str = "\n",
        **transforms,
    ) -> None:
        calls = [
            [_random_choice(rng, [0, 1, 2, None]) for _ in range(dog_count)]
            for _ in range(variant_count)
        ]
        sites = (
            ["5", "rs\xa01", "0", _random_choice(rng, ["7", "007", "9" * 18]), "A", "c"]
            for _ in calls
        )
        dogs = (
            ["0", _random_choice(rng, ["1", "01", "x", "y"]), "0", "0", "?", "-9"]
            for _ in range(dog_count)
        )
        row = dict(
            fileset_id=len(rows), stem="set", bed=encode_bed(calls, len(rows) % 4)
        )
        row |= {
            "bim": line_ending.join(map(delimiter.join, sites)),
            "fam": "".join(
                delimiter + delimiter.join(dog) + line_ending for dog in dogs
            ),
        }
        row["delivered_at"] = START_TIME + timedelta(days=int(rng.integers(3)))
        rows.append(
            row | {name: transform(row[name]) for name, transform in transforms.items()}
        )

    for dog_count in (0, 1, 4, 5, 7, 70):
        add_fileset(3, dog_count)
        add_fileset(2, dog_count, " \t ", "\r\n \r\n")
    add_fileset(0, 3)
    for name in ("bed", "bim", "fam"):
        add_fileset(2, 2, **{name: lambda _: None})
    add_fileset(2, 2, bed=lambda _: b"\x6c")
    add_fileset(
        2, 2, bed=lambda bed: b"\x6c\x1b\x00" + bed[3:], bim=lambda bim: bim + " extra"
    )
    add_fileset(2, 2, bed=lambda bed: bed + b"\0")
    add_fileset(2, 2, bed=lambda bed: bed[:-1], fam=lambda fam: fam + "cut short")
    for pos in ("-1", "1" * 19, "١", "1e3"):
        add_fileset(1, 2, bim=lambda _: f"1 . 0 {pos} A C")
    return rows


def _make_p_text(rng: np.random.Generator) -> str | None:
    return (
        _random_choice(rng, EDGE_CASE_P_VALUES)
        if rng.random() < 0.25
        else f"{10 ** -rng.exponential(1.2):.1g}"
    )


def _make_results(rng: np.random.Generator, variants: list[dict]) -> list[dict]:
    traits = (*COLOURS[:3], "tan", "cream", "merle")
    paths = [
        f"r{run}/GWAS_{label_column(trait)}.x.glm.logistic"
        for trait in traits
        for run in (1, 2)
    ]
    paths += ["GWAS_red..glm.", "GWAS_Q243_.a.glm.b"]
    paths += ["GWAS_red.glm.x", "GWAS_.a.glm.b", "GWAS_red.a.glm.d/gwas_red.a.glm.b"]
    rows = []
    for path in paths:
        for variant in variants:
            if rng.random() < 0.3:
                variant_id = (
                    _random_choice(rng, [None, "unknown", ""])
                    if rng.random() < 0.1
                    else snp_id(variant)
                )
                written_at = START_TIME + timedelta(
                    hours=_random_choice(rng, [0, 3, 4, 24 * 40])
                )
                row = dict(
                    file_path=path,
                    chrom=variant["chrom"],
                    pos=variant["pos"],
                    snp_id=variant_id,
                    obs_ct=9,
                )
                rows.append(
                    row
                    | dict(
                        odds_ratio=None, p_text=_make_p_text(rng), written_at=written_at
                    )
                )
    return rows + rows[:40]


def _make_list_files(rng: np.random.Generator, variants: list[dict]) -> dict[str, list]:
    def make_lines(header: str | None, template: str, count: int = 25) -> list:
        variant_ids = [snp_id(_random_choice(rng, variants)) for _ in range(count)] + [
            "unknown",
            snp_id(variants[0]).lower(),
        ]
        return [
            header,
            "",
            "see the notes on this",
            *(
                template.format(id=variant_id, p=_make_p_text(rng))
                for variant_id in variant_ids
            ),
        ]

    black, liver, white, red, yellow, grey, tan, cream = (
        f"SNP_{label_column(colour)}.txt" for colour in COLOURS
    )
    return {
        f"a/{black}": make_lines("SNP_ID\tP_value", "{id}\t{p}", 70),
        f"nhóm b/{black}": make_lines("P_value\tSNP_ID\r", "{p}\t{id}\r"),
        f"a/{liver}": make_lines(
            " SNP_ID  variant_id\tP_value P_value ", "rs1 {id} {p} 0.5"
        ),
        f"a/{white}": make_lines("variant_id", "\t{id}"),
        "SNP_red.txt": ["SNP_ID", snp_id(variants[27])],
        f"a/{red}": make_lines("marker\tP_value", "{id}\t{p}"),
        f"b/{red}": make_lines(None, "{id}"),
        f"a/{yellow}": ["SNP_ID\tP_value"],
        f"a/{grey}": make_lines("SNP_ID", "{id}", 0),
        f"a/{tan}": make_lines("SNP_ID", "{id}", 3),
        f"a/{cream}": make_lines("SNP_ID", "{id}", 3),
        f"a/{black}.bak": make_lines("SNP_ID", "{id}", 3),
        "a/SNP_.txt": make_lines("SNP_ID", "{id}", 1),
        "a/SNP_Q243_.txt": make_lines("SNP_ID", "{id}", 1),
        "a/SNP_vằn = 50%.txt": make_lines("SNP_ID", "{id}", 1),
        f"a/SNP_{label_column(COMPOSITES[0])}.txt": make_lines("SNP_ID", "{id}", 2),
    }


def _make_panel() -> list[dict]:
    alleles = {"ref_allele": "A", "alt_allele": "C"}
    return [
        dict(marker_id=700 - 7 * i, chrom=str(i + 8), pos=100 * i, **alleles)
        for i in range(6)
    ]


def _make_dataset_files(rng: np.random.Generator, panel: list[dict]) -> dict[str, list]:
    feature_names = [snp_id(marker) for marker in panel[:5]] + ["off panel", "constant"]

    def make_lines(
        label_col: str,
        features: list[str],
        count: int,
        labels: str = "01",
        line_ending: str = "",
    ) -> list[str]:
        header = [*features[:1], "dog_id", label_col, *features[1:]]
        rows = [",".join(f'"{name}"' if "," in name else name for name in header)]
        for i in range(count):
            calls = {name: int(rng.integers(3)) for name in feature_names} | {
                "constant": 2
            }
            fields = {
                name: _random_choice(rng, ["{}", "{}.0", '"{}"']).format(call)
                for name, call in calls.items()
            }
            fields[label_col] = labels[
                int(
                    calls[feature_names[0]] + calls[feature_names[1]] + rng.normal() > 2
                )
                % len(labels)
            ]
            fields["dog_id"] = (
                "same"
                if i % 3 == 0
                else _random_choice(rng, [f"d{i}", f'"é,{i}"', f" {i}"])
            )
            fields[_random_choice(rng, list(fields))] = _random_choice(
                rng, ["", "NA", "-9", "1.00", " 1", "2"]
            )
            rows.append(",".join(fields[name] for name in header))
        edge_case_rows = (
            "",
            rows[-1] + ",1",
            rows[-1][:3],
            rows[-1],
            '"' + rows[-1],
            rows[-1] + '"',
        )
        return [row + line_ending for row in (*rows, *edge_case_rows)]

    def make_file(
        folder: str, trait: str, features: list[str], count: int, **kwargs
    ) -> tuple[str, list]:
        return f"{folder}/Dataset_{label_column(trait)}.csv", make_lines(
            label_column(trait), features, count, **kwargs
        )

    files = [
        make_file("a", "black", feature_names, 90),
        make_file(
            "b",
            "black",
            [feature_names[3], feature_names[0], feature_names[3]],
            30,
            line_ending="\r",
        ),
        make_file("a", "white", feature_names[:2], 40),
        make_file("a", "merle", feature_names[:2], 12, labels="1"),
        make_file("a", "tan", [], 12),
        make_file("a", COMPOSITES[0], feature_names[:2], 12),
    ]
    return dict(files) | {
        "a/Dataset_red.csv": ["dog_id,red,x", "only,1,2"],
        "b/Dataset_red.csv": ["dog_id,red,y"],
        "c/Dataset_red.csv": make_lines("blue", feature_names[:1], 3),
        "d/Dataset_red.csv": [None, "dog_id,red,z", "7,1,1"],
        "a/Dataset_.csv": ["dog_id,"],
        "a/dataset_red.csv": make_lines("red", feature_names[:1], 3),
    }


def _make_calls(rng: np.random.Generator, panel: list[dict]) -> list[dict]:
    marker_ids = [marker["marker_id"] for marker in panel if marker is not panel[2]]
    rows = []
    for call_id in range(900):
        called_at = START_TIME + timedelta(
            hours=_random_choice(rng, [0, 3, 4, 30, 24 * 35])
        )
        dog_id = (
            500_001
            if call_id % 3 == 0
            else _random_choice(rng, [None, -4, 2**62 + 1, *range(1, 70)])
        )
        marker_id = _random_choice(rng, [*marker_ids, *marker_ids, None, 1])
        dosage = (
            None
            if marker_id == marker_ids[-1]
            else _random_choice(rng, [0, 0, 0, 1, 1, 2, None, -1, 3])
        )
        delay = timedelta(
            hours=_random_choice(rng, [1, 24, 600]), microseconds=call_id % 2
        )
        row = dict(
            call_id=call_id,
            dog_id=dog_id,
            marker_id=marker_id,
            dosage=dosage,
            chip_id=call_id % 2,
        )
        rows.append(row | dict(called_at=called_at, received_at=called_at + delay))
    return rows + rows[:60] + rows[3:4] * 400


def _make_answers(rng: np.random.Generator) -> list[dict]:
    questions = [
        *map(label_column, COLOURS[:3] + COMPOSITES[:1]),
        "black",
        "q243_white_coat_color",
    ]
    rows = []
    for answer_id in range(500):
        answered_at = START_TIME + timedelta(seconds=int(rng.integers(3)))
        row = dict(
            answer_id=answer_id,
            dog_id=_random_choice(rng, [None, 500_001, *range(5, 80)]),
        )
        row |= dict(
            question=_random_choice(rng, questions),
            answer=_random_choice(rng, [0, 0, 1, 1, 1, None, -9]),
        )
        rows.append(
            row
            | dict(
                answered_at=answered_at,
                received_at=answered_at + timedelta(days=answer_id % 40),
            )
        )
    return rows + rows[:30]
