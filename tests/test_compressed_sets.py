"""Check decoding of third-party PGEN filesets against a byte-by-byte reference decoder."""

import io
import re

import numpy as np
import pyarrow as pa
import pytest

from coatcast.functions.pgen_records import decode_records, encode_records
from coatcast.plans import filesets
from coatcast.sources.runs import latest_run
from tests.support import assert_same_rows, read_rows, records, write_table


class ByteReader(io.BytesIO):
    def numbers(self, count: int, bits: int) -> list[int]:
        data = self.read(size := (count * bits + 7) // 8)
        assert len(data) == size
        return [
            int.from_bytes(data[i * bits // 8 : (i * bits + bits + 7) // 8], "little")
            >> i * bits % 8
            & 2**bits - 1
            for i in range(count)
        ]

    def varint(self) -> int:
        (byte,) = self.numbers(1, 8)
        return byte if byte < 128 else byte - 128 + 128 * self.varint()


def reference_decode_record(
    record_type: int, record: bytes, dog_count: int, base_codes: list[int] | None
) -> list[int]:
    encoding = record_type & 7
    reader = ByteReader(record)
    assert encoding != 5 and (base_codes is not None or encoding not in (2, 3))
    if encoding == 1:
        pairs = {3 * a + b: (a, b) for a in range(4) for b in range(a + 1, 4)}
        assert (pair := pairs.get(reader.numbers(1, 8)[0]))
        codes = [pair[bit] for bit in reader.numbers(dog_count, 1)]
    else:
        codes = (
            reader.numbers(dog_count, 2)
            if encoding == 0
            else list(base_codes) if encoding < 4 else [encoding - 4] * dog_count
        )
    if encoding and (length := reader.varint()):
        assert length <= dog_count
        group_starts, indices = (
            reader.numbers(
                -(-length // 64), 8 * max(1, (dog_count.bit_length() + 7) // 8)
            ),
            [],
        )
        group_sizes = [*reader.numbers(len(group_starts) - 1, 8), None]
        diff_codes = reader.numbers(length, 2)
        for start, size in zip(group_starts, group_sizes):
            offset = reader.tell()
            indices += np.cumsum(
                [
                    start,
                    *(
                        reader.varint()
                        for _ in range(min(64, length - len(indices)) - 1)
                    ),
                ]
            ).tolist()
            assert size in (None, reader.tell() - offset - 63)
        assert indices == sorted(set(indices)) and indices[-1] < dog_count
        for index, code in zip(indices, diff_codes):
            codes[index] = code
    assert record_type > 7 or not reader.read()
    return [(2, 1, 0, 3)[code] for code in codes] if encoding == 3 else codes


def reference_parse_table(text: str, required_columns: set[str]) -> list[dict]:
    lines = [
        line
        for line in text.split("\n")
        if line.strip(" \t\r") and not line.startswith("##")
    ]
    assert lines
    header, *rows = (
        re.findall(r"[^ \t\r]+", line)
        for line in [lines[0].removeprefix("#"), *lines[1:]]
    )
    assert required_columns <= set(header) and all(
        len(row) == len(header) for row in rows
    )
    return [dict(zip(header[::-1], row[::-1])) for row in rows]


def reference_decode_set(row: dict) -> tuple[list[dict], list[dict]]:
    """Decode a fileset into variant and dog rows. Raise AssertionError if it is malformed."""
    assert None not in row.values()
    sites = reference_parse_table(row["pvar"], {"CHROM", "POS", "ID", "REF", "ALT"})
    dogs = reference_parse_table(row["psam"], {"IID"})
    assert all(re.fullmatch("[0-9]{1,18}", site["POS"]) for site in sites)
    reader, calls = ByteReader(row["pgen"]), []
    (*magic, mode), counts, (control,) = (
        reader.numbers(3, 8),
        reader.numbers(2, 32),
        reader.numbers(1, 8),
    )
    assert (
        magic == [0x6C, 0x1B] and mode in (2, 16) and counts == [len(sites), len(dogs)]
    )
    blocks = (
        []
        if mode == 2
        else [min(65_536, len(sites) - start) for start in range(0, len(sites), 65_536)]
    )
    offsets = reader.numbers(len(blocks), 64)
    widths = (8 if control & 4 else 4, 8 + 8 * (control & 3), control >= 192)
    for offset, (types, lengths, _) in zip(
        offsets, [[reader.numbers(n, bits) for bits in widths] for n in blocks]
    ):
        assert offset == reader.tell()
        base_codes = None
        for record_type, length in zip(types, lengths):
            calls.append(
                reference_decode_record(
                    record_type, bytes(reader.numbers(length, 8)), len(dogs), base_codes
                )
            )
            base_codes = base_codes if record_type & 7 in (2, 3) else calls[-1]
    calls += [reader.numbers(len(dogs), 2) for _ in sites if mode == 2]
    assert not reader.read()
    variants = [
        {
            "set_id": row["set_id"],
            "line_no": i,
            "chrom": site["CHROM"],
            "pos": int(site["POS"]),
            "snp": site["ID"],
        }
        | {
            "ref_allele": site["REF"],
            "alt_allele": site["ALT"],
            "dosages": [(0, 1, 2, None)[code] for code in codes],
        }
        for i, (site, codes) in enumerate(zip(sites, calls), 1)
    ]
    return variants, [
        {"set_id": row["set_id"], "slot": slot, "iid": dog["IID"]}
        for slot, dog in enumerate(dogs)
    ]


def to_record_array(types: list[int], payloads: list[bytes]) -> pa.StructArray:
    return pa.array(
        [
            dict(kind=kind, record=data, base_kind=kind, base=b"")
            for kind, data in zip(types, payloads)
        ]
    )


@pytest.mark.parametrize("dogs", [0, 1, 5, 255, 256, 3000])
def test_records_round_trip_for_every_written_encoding(dogs):
    rng = np.random.default_rng(dogs)
    freqs = [
        [1, 0, 0, 0],
        [0.001, 0, 0, 0.999],
        [0.05, 0.02, 0.9, 0.03],
        [0.5, 0.45, 0.03, 0.02],
        [0, 1, 0, 0],
        None,
    ]
    calls = np.array([rng.choice(4, dogs, p=probs) for probs in freqs * 3], np.uint8)
    types, payloads = encode_records(calls)
    types, payloads = types.tolist(), payloads.to_pylist()
    assert [
        reference_decode_record(*record, dogs, None) for record in zip(types, payloads)
    ] == calls.tolist()
    decoded, is_valid = decode_records(to_record_array(types, payloads), dogs)
    assert (
        is_valid.all()
        and decoded.tolist() == calls.tolist()
        and (dogs < 3000 or set(types) == {0, 1, 4, 6, 7})
    )


def test_import_decodes_valid_filesets_and_quarantines_invalid_ones(
    spark, data_folder, tmp_path
):
    pgen_sets, rng = list(
        read_rows(data_folder / "sf0.01", "pgen_sets")
    ), np.random.default_rng(2)
    small_sets = [row for row in pgen_sets if 0 < len(row["pgen"] or b"") < 2000]
    # Generate more filesets by flipping one bit of a pgen file or by emptying a file.
    for i in range(600):
        content = bytearray((row := small_sets[i % len(small_sets)])["pgen"])
        content[rng.choice([*range(11), *range(12, len(content))])] ^= 1 << int(
            rng.integers(8)
        )
        pgen_sets.append(row | {"set_id": -1 - i, "pgen": bytes(content)})
    pgen_sets += [
        small_sets[0] | {"set_id": -1000, "pvar": ""},
        small_sets[0] | {"set_id": -1001, "pgen": b""},
    ]
    variants, dogs, invalid_ids = [], [], []
    for row in pgen_sets:
        try:
            set_variants, set_dogs = reference_decode_set(row)
        except AssertionError:
            invalid_ids.append(row["set_id"])
        else:
            variants, dogs = variants + set_variants, dogs + set_dogs

    write_table(tmp_path, "pgen_sets", pgen_sets, parts=2)
    assert_same_rows(
        filesets.compressed_fileset_import(spark, str(tmp_path), str(tmp_path / "out")),
        variants,
    )
    run = latest_run(spark, str(tmp_path / "out"))
    assert_same_rows(run.read_table("fileset_dogs").select(*dogs[0]), dogs)
    quarantine = records(run.read_table("quarantine"))
    assert sorted(row["set_id"] for row in quarantine) == sorted(invalid_ids)
    reasons = {row["reason"] for row in quarantine}
    assert reasons >= {
        "bad_header",
        "bad_magic",
        "bad_length",
        "counts_disagree",
        "bad_record",
    }
