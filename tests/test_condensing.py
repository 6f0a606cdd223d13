"""Check that dimensionality reduction over many variants uses bounded memory."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from coatcast.functions.calls import packed_array
from coatcast.models import wide
from coatcast.models.preparation import Scaler
from tests.support import measure_peak_memory_mb


def test_full_shard_reduction_preserves_inner_products_in_bounded_memory():
    # Synthetic calls, where 3 means missing. Scaling them all at once would take 128 MB.
    calls = np.random.default_rng(1).integers(0, 4, (40_000, 400), np.uint8)
    slots = np.arange(400)
    cohort = SimpleNamespace(
        value={"coat": np.rec.fromarrays([slots, slots >= 320], names="slot,is_test")}
    )
    shard = pa.table(
        {
            "trait": ["coat"] * 40_000,
            "variant_no": np.arange(40_000),
            "dosages": packed_array(calls),
        }
    )
    (_, reduced, _), peak_mb = measure_peak_memory_mb(
        lambda: wide._merge_parts(shard, cohort, 0)
    )
    features = Scaler.fit(calls.T[:320]).scale(calls.T)
    assert np.allclose(reduced @ reduced.T, features @ features.T, rtol=1e-9, atol=1e-7)
    assert peak_mb < 64
