"""Compressed genotype filesets: a pgen file of calls, a pvar file of variants and a psam file of dogs.

A pgen file indexes its records in blocks of 65,536 variants, and no record refers outside its
block. A table is written as many self-contained filesets, one per task. Filesets are read from files,
one range of variants per task, or from the rows of the ``pgen_sets`` table. Only hard calls are
supported; phase, dosage and multi-allelic tracks are skipped.
"""

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    col,
    expr,
    forall,
    get,
    ifnull,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from coatcast.functions.calls import (
    decode_by_dog_count,
    to_call_matrix,
    dosage_array,
    pack_dosages,
    packed_array,
)
from coatcast.functions.columns import blank_separated_fields
from coatcast.functions.pgen_records import (
    decode_records,
    encode_records,
    is_ld_compressed,
)
from coatcast.operators.cohort import ALL_DOGS_TRAIT, Cohort
from coatcast.operators.frames import compute_once, build_output_schema
from coatcast.operators.partitioning import (
    skew_aware_join,
    repartition_for_compute,
    repartition_and_group,
)
from coatcast.operators.ranking import with_rank
from coatcast.operators.reshape import variants_per_task
from coatcast.sources.bed import FAM_FIELDS, require_matching_dogs, format_dog_lines
from coatcast.sources.binary_files import (
    create_in_task,
    open_in_task,
    create_shared_folder,
)
from coatcast.sources.text_files import field_by_header, read_lines, split_tab_fields

# Format constants: the header (magic bytes, storage mode, variant count, dog count, index layout), the
# storage modes, the block size, and the headers and required columns of the two text files.
_HEADER_FORMAT = "<2sBIIB"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_MAGIC = bytes.fromhex("6c1b")
_FIXED_WIDTH, _INDEXED = 0x02, 0x10
_VARIANTS_PER_BLOCK = 1 << 16
_PVAR_HEADER = '##INFO=<ID=NO,Number=1,Type=Integer,Description="Stored order">\n#CHROM\tPOS\tID\tREF\tALT\tINFO\n'
_PSAM_HEADER = "#FID\tIID\tPAT\tMAT\tSEX\theight_cm\n"
_REQUIRED_COLUMNS = {"pvar": ["CHROM", "POS", "ID", "REF", "ALT"], "psam": ["IID"]}

# Index layout used when writing: one byte per record type, four per length, trusted REF alleles.
_OUTPUT_LAYOUT = 0x47

# Number of variants decoded per task. Must divide the block size evenly.
_RANGE_SIZE = 1 << 10

_RECORD_TYPE = pa.struct(
    {
        "kind": pa.int32(),
        "record": pa.binary(),
        "base_kind": pa.int32(),
        "base": pa.binary(),
    }
)


def write_pgen_sets(variants: DataFrame, cohort: Cohort, folder: str) -> str:
    """Write the variants as numbered filesets ordered by ``variant_no``, and return a glob for their pgen files."""
    folder, set_size = create_shared_folder(variants.sparkSession, folder), min(
        _VARIANTS_PER_BLOCK, variants_per_task(variants, cohort)
    )

    def write_set(table: pa.Table) -> pa.Table:
        stem = f"{folder}/set-{table['set_no'][0].as_py():07d}"
        table = table.drop_null().sort_by("place")
        calls = to_call_matrix(table["dosages"], cohort.value[ALL_DOGS_TRAIT].slot)
        contents = {
            "psam": (
                _PSAM_HEADER + format_dog_lines(cohort, FAM_FIELDS, "NA")
            ).encode(),
            "pvar": "".join([_PVAR_HEADER, *table["line"].to_pylist()]).encode(),
            "pgen": _encode_pgen(calls),
        }
        for extension, content in contents.items():
            with create_in_task(f"{stem}.{extension}") as file:
                file.write(content)
        return pa.table({"stem": [stem]})

    line_expr = r"concat_ws('\t', chrom, string(pos), snp, ref_allele, alt_allele, 'NO=') || variant_no || '\n' AS line"
    packed = variants.withColumn("dosages", pack_dosages("dosages"))
    lines = packed.selectExpr("1 AS whole", "variant_no", line_expr, "dosages")
    ranked = with_rank(lines, ["whole"], ["variant_no"]).withColumn(
        "set_no", expr(f"(place - 1) div {set_size}")
    )
    # An otherwise null placeholder row ensures the first fileset, including its dogs, is written even with no variants.
    rows = ranked.unionByName(
        variants.sparkSession.range(1).toDF("set_no"), allowMissingColumns=True
    )
    repartition_and_group(rows, "set_no").applyInArrow(
        write_set, "stem string"
    ).write.format("noop").mode("append").save()
    return f"{folder}/set-*.pgen"


def read_dogs(spark: SparkSession, pgen_path: str) -> DataFrame:
    """Read the ``dogs`` table from the filesets matching ``pgen_path``. All filesets must contain the same dogs."""
    rows = _read_rows(spark, pgen_path.removesuffix("pgen") + "psam")
    return require_matching_dogs(
        rows.select("file_path", col("index").alias("slot"), *_dog_columns()),
        "file_path",
        pgen_path,
    )


def read_variants(spark: SparkSession, pgen_path: str) -> DataFrame:
    """Read the ``variants`` table from filesets such as ``set-*.pgen``, numbered by INFO or else by line order."""
    stored_no = regexp_extract(
        field_by_header("INFO"), r"(?:\A|;)NO=(-?[0-9]+)", 1
    ).try_cast("bigint")
    sites = _read_rows(spark, pgen_path.removesuffix("pgen") + "pvar").select(
        coalesce(stored_no, "row_no").alias("variant_no"),
        *_site_columns(),
        "file_path",
        "index",
        expr(f"index div {_RANGE_SIZE} AS range_no"),
    )

    def read_range(table: pa.Table) -> pa.Table:
        path = table["file_path"][0].as_py().removesuffix("pvar") + "pgen"
        block, start = divmod(
            table["range_no"][0].as_py() * _RANGE_SIZE, _VARIANTS_PER_BLOCK
        )
        with open_in_task(path) as file:
            pgen = _PgenFile(file)
            calls, is_valid = decode_records(
                pgen.records(block, slice(start, start + _RANGE_SIZE)), pgen.dog_count
            )
        if len(calls) != table.num_rows or not is_valid.all():
            raise ValueError(
                f"{path} does not hold a sound record for each variant of its pvar file."
            )
        return table.sort_by("index").append_column("dosages", packed_array(calls))

    schema = build_output_schema(sites, sites.columns, "dosages binary")
    return repartition_and_group(sites, "file_path", "range_no").applyInArrow(
        read_range, schema
    )


def validate_pgen_sets(filesets: DataFrame) -> DataFrame:
    """Parse each fileset in ``pgen_sets`` into headers, lines and ``records``, with its first error as ``reason``.

    Corruption within a record is only detected by :func:`decode_pgen_variants`.
    """
    parsed_columns = {}
    reason = when(expr("pgen IS NULL OR pvar IS NULL OR psam IS NULL"), "file_missing")
    for name, required_columns in _REQUIRED_COLUMNS.items():
        lines = F.filter(
            split(name, "\n"),
            lambda line: line.rlike(r"[^ \t\r]") & ~line.startswith("##"),
        )
        filesets = compute_once(filesets, **{f"{name}_all": lines})
        header = blank_separated_fields(
            regexp_replace(get(f"{name}_all", 0), r"\A#", "")
        )
        parsed_columns |= {
            f"{name}_header": header,
            f"{name}_lines": expr(f"slice({name}_all, 2, size({name}_all))"),
        }
        missing_count = F.size(array_except(lit(required_columns), f"{name}_header"))
        reason = reason.when(ifnull(missing_count, lit(1)) > 0, "bad_header")

    def all_lines_valid(name: str, predicate: Callable[[Column], Column]) -> Column:
        split_lines = transform(f"{name}_lines", blank_separated_fields)
        return forall(
            split_lines,
            lambda fields: (F.size(fields) == F.size(f"{name}_header"))
            & predicate(fields),
        )

    pos_index = expr("int(array_position(pvar_header, 'POS')) - 1")
    sites_valid = all_lines_valid(
        "pvar", lambda fields: get(fields, pos_index).rlike(r"\A[0-9]{1,18}\z")
    )
    reason = reason.when(
        ~(sites_valid & all_lines_valid("psam", lambda _: lit(True))), "bad_line"
    )
    split_udf = arrow_udf(
        _split_files,
        from_arrow_type(
            pa.struct({"fault": pa.string(), "records": pa.list_(_RECORD_TYPE)})
        ),
    )
    split_result = split_udf.asNondeterministic()(
        "pgen", F.size("pvar_lines"), F.size("psam_lines")
    )
    parsed = compute_once(filesets, **parsed_columns).withColumn("split", split_result)
    return parsed.select(
        "set_id",
        *parsed_columns,
        "split.records",
        reason.otherwise(col("split.fault")).alias("reason"),
    )


def decode_pgen_variants(validated_sets: DataFrame) -> DataFrame:
    """Return one row per variant in the valid filesets, with null ``dosages`` if its record is corrupt.

    Records are repartitioned while still compressed, so a very large fileset does not cause straggler tasks.
    """
    records = validated_sets.where("reason IS NULL").selectExpr(
        "set_id",
        "pvar_header AS header",
        "size(psam_lines) AS n_dogs",
        "posexplode(arrays_zip(pvar_lines, records)) AS (index, variant)",
    )
    dosages = arrow_udf(_decode_dosages, "array<tinyint>")("variant.records", "n_dogs")
    return (
        repartition_for_compute(records, "set_id", "index")
        .withColumn("fields", blank_separated_fields("variant.pvar_lines"))
        .select(
            "set_id",
            expr("index + 1L AS line_no"),
            *_site_columns(),
            dosages.alias("dosages"),
        )
    )


def parse_psam_dogs(validated_sets: DataFrame) -> DataFrame:
    """Return one row per dog in the valid filesets. ``slot`` is the dog's index in that fileset's dosages."""
    lines = validated_sets.where("reason IS NULL").selectExpr(
        "set_id", "psam_header AS header", "posexplode(psam_lines) AS (slot, line)"
    )
    split_lines = lines.withColumn("fields", blank_separated_fields("line"))
    return split_lines.select("set_id", col("slot").cast("long"), *_dog_columns())


class _PgenFile:
    """Reader for the header, index and records of an open pgen file. Raises ValueError on malformed input."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        header = struct.unpack(_HEADER_FORMAT, self._read(0, _HEADER_SIZE))
        magic, self._mode, self.variant_count, self.dog_count, self._layout = header
        if (
            magic != _MAGIC
            or self._mode not in (_FIXED_WIDTH, _INDEXED)
            or self._mode == _INDEXED
            and self._layout & 8
        ):
            raise ValueError("bad_magic")
        self._blocks = -(-self.variant_count // _VARIANTS_PER_BLOCK)

    def all_records(self) -> pa.Array:
        """Read the records of all blocks, which must be contiguous from the end of the index to the end of the file."""
        end = self._index_start(self._blocks)
        for block in range(self._blocks):
            if (offsets := self._index(block)[1])[0] != end:
                raise ValueError("bad_length")
            end = offsets[-1]
        if end != self._file.size():
            raise ValueError("bad_length")
        blocks = [
            self.records(block, slice(0, _VARIANTS_PER_BLOCK))
            for block in range(self._blocks)
        ]
        return pa.chunked_array(blocks, _RECORD_TYPE).combine_chunks()

    def records(self, block: int, record_slice: slice) -> pa.StructArray:
        """Read a slice of a block. LD-compressed records include their base record, so each decodes independently."""
        record_types, offsets = self._index(block)
        indices = np.arange(len(record_types))
        ld_mask = is_ld_compressed(record_types)
        base_indices = np.maximum.accumulate(indices * ~ld_mask)[record_slice]
        first_index = base_indices.min(initial=len(record_types))
        offsets = offsets[first_index : record_slice.stop + 1]
        data = self._read(offsets[0], offsets[-1] - offsets[0])
        buffers = [
            None,
            pa.py_buffer((offsets - offsets[0]).astype(np.int32)),
            pa.py_buffer(data),
        ]
        records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        base_records = pc.if_else(
            ld_mask[record_slice], records.take(base_indices - first_index), b""
        )
        fields = [
            record_types[record_slice],
            records.take(indices[record_slice] - first_index),
            record_types[base_indices],
            base_records,
        ]
        return pa.StructArray.from_arrays(fields, type=_RECORD_TYPE)

    def _index(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's record types and file offsets. An extra final offset marks the end of the last record."""
        count = max(
            0,
            min(_VARIANTS_PER_BLOCK, self.variant_count - block * _VARIANTS_PER_BLOCK),
        )
        if self._mode == _FIXED_WIDTH:
            indices = block * _VARIANTS_PER_BLOCK + np.arange(count + 1)
            return np.zeros(count, np.int32), _HEADER_SIZE + indices * (
                (self.dog_count + 3) // 4
            )
        start, (type_bytes, size_bytes, *_) = self._index_start(
            block
        ), self._index_parts(count)
        record_types = self._read(start, type_bytes).astype(np.int32)
        if not self._layout & 4:
            record_types = np.column_stack(
                [record_types & 15, record_types >> 4]
            ).ravel()[:count]
        width = (self._layout & 3) + 1
        sizes = self._read(start + type_bytes, size_bytes).reshape(
            count, width
        ) @ 256 ** np.arange(width)
        return (
            record_types,
            np.append(
                self._read(_HEADER_SIZE + 8 * block, 8).view("<i8"), sizes
            ).cumsum(),
        )

    def _index_parts(self, count: int) -> list[int]:
        """Return the byte sizes of the type, length, allele count and flag sections for ``count`` variants."""
        layout = self._layout
        bit_widths = (
            8 if layout & 4 else 4,
            8 * (layout & 3) + 8,
            8 * (layout >> 4 & 3),
            layout >> 6 == 3,
        )
        return [(count * width + 7) // 8 for width in bit_widths]

    def _index_start(self, block: int) -> int:
        if self._mode == _FIXED_WIDTH:
            return _HEADER_SIZE
        return (
            _HEADER_SIZE
            + 8 * self._blocks
            + sum(
                self._index_parts(min(block * _VARIANTS_PER_BLOCK, self.variant_count))
            )
        )

    def _read(self, start: int, size: int) -> np.ndarray:
        if not 0 <= start <= start + size <= self._file.size():
            raise ValueError("bad_length")
        return np.frombuffer(self._file.read_at(int(size), int(start)), np.uint8)


def _encode_pgen(calls: np.ndarray) -> bytes:
    """Encode a call matrix as a pgen file with at most one block."""
    header = struct.pack(_HEADER_FORMAT, _MAGIC, _INDEXED, *calls.shape, _OUTPUT_LAYOUT)
    if not len(calls):
        return header
    record_types, records = encode_records(calls)
    index = (
        record_types.astype(np.uint8).tobytes()
        + pc.binary_length(records).to_numpy().astype("<u4").tobytes()
    )
    return b"".join(
        [
            header,
            struct.pack("<q", _HEADER_SIZE + 8 + len(index)),
            index,
            *records.to_pylist(),
        ]
    )


def _split_files(
    contents: pa.Array, variant_counts: pa.Array, dog_counts: pa.Array
) -> pa.Array:
    reasons, record_arrays = [], []
    for content, *expected_counts in zip(
        contents.fill_null(b""), variant_counts.to_pylist(), dog_counts.to_pylist()
    ):
        try:
            pgen = _PgenFile(pa.BufferReader(content.as_buffer()))
            if [pgen.variant_count, pgen.dog_count] != expected_counts:
                raise ValueError("counts_disagree")
            reason, records = None, pgen.all_records()
        except ValueError as error:
            reason, records = str(error), pa.array([], _RECORD_TYPE)
        reasons.append(reason)
        record_arrays.append(records)
    offsets = np.cumsum([0, *map(len, record_arrays)], dtype=np.int32)
    records_per_file = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(record_arrays)
    )
    return pa.StructArray.from_arrays(
        [pa.array(reasons, pa.string()), records_per_file], ["fault", "records"]
    )


def _decode_dosages(records: pa.Array, dog_counts: pa.Array) -> pa.Array:
    def decode(batch: pa.Array, dog_count: int) -> pa.Array:
        calls, is_valid = decode_records(batch, dog_count)
        return dosage_array(calls).take(pa.array(np.arange(len(batch)), mask=~is_valid))

    return decode_by_dog_count(decode, records, dog_counts)


def _site_columns() -> list[Column]:
    return [
        field_by_header("CHROM").alias("chrom"),
        field_by_header("POS").cast("bigint").alias("pos"),
        field_by_header("ID").alias("snp"),
        field_by_header("REF").alias("ref_allele"),
        field_by_header("ALT").alias("alt_allele"),
    ]


def _dog_columns() -> list[Column]:
    return [
        ifnull(field_by_header("FID"), lit("0")).alias("fid"),
        field_by_header("IID").alias("iid"),
        ifnull(field_by_header("PAT"), lit("0")).alias("father"),
        ifnull(field_by_header("MAT"), lit("0")).alias("mother"),
        ifnull(field_by_header("SEX").try_cast("int"), lit(0)).alias("sex"),
        field_by_header("height_cm", "PHENO1").try_cast("double").alias("height_cm"),
    ]


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``fields`` and ``index`` of each data line. The ``header`` is a file's first line not starting with ##."""
    lines = read_lines(spark, [path]).where(~col("line").startswith("##"))
    headers = lines.groupBy("file_path").agg(
        min_by("line", "line_no").alias("line"), F.min("line_no").alias("top")
    )
    headers = headers.select(
        "file_path", split_tab_fields(header=True).alias("header"), "top"
    )
    rows = skew_aware_join(lines, headers, ["file_path"], "line_id").where(
        r"line_no > top AND line RLIKE '[^\\r]'"
    )
    index_columns = expr("line_no - top - 1 AS index"), expr("line_id - top AS row_no")
    return rows.select(
        "file_path", "header", split_tab_fields().alias("fields"), *index_columns
    )
