"""Sheet exports: scan by header name, rename to working names, conform.

An export is any table with the sheet's headers in either spelling (current:
``Spieler``/``Typ``/``Zeit``; older: ``Name``/``Aktion``/``Zeitstempel``), in
any column order, possibly missing some columns and carrying extra ones.
Columns are always bound by name, never by position: reading a CSV with a
fixed schema would silently swap reordered columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import number_text
from ..schema import EXPECTED_WORKING, LEGACY_HEADERS, STORED_COLUMNS, STORED_SCHEMA, WORKING_NAMES
from . import fs


CSV_OPTIONS = {"header": True, "inferSchema": False, "multiLine": True, "escape": '"'}


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one export file or folder.

    Parquet keeps its own types (older exports store ``Betrag`` as a number).
    CSV is read with its header row and every column as text.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).csv(path)
    raise ValueError(f"unsupported export format: {fmt}")


def read_by_layout(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> list[DataFrame]:
    """Export files of any layouts, one DataFrame per header order and types, so
    that thousands of like files are one scan."""
    layouts: dict[str, tuple[T.StructType, list[str]]] = {}
    for path in paths:
        schema = read_export(spark, path, fmt).schema
        layouts.setdefault(schema.json(), (schema, []))[1].append(path)
    return [spark.read.schema(schema).options(**CSV_OPTIONS if fmt == "csv" else {}).format(fmt).load(files) for schema, files in layouts.values()]


def stream_exports(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files as they arrive in a folder, under the current headers.

    The first file there gives the column types. Parquet files may then use
    either header spelling and leave columns out. CSV files must all have the
    first one's header; another header stops the stream with an error.
    """
    landed = fs.matching(spark, f"{source}/*" if fs.is_dir(spark, source) else source)
    files = [path for path in landed if not path.rsplit("/", 1)[-1].startswith(("_", "."))]
    layout = read_export(spark, files[0], fmt).schema if files else STORED_SCHEMA
    if fmt == "parquet":
        absent = [name for name in [*STORED_COLUMNS, *LEGACY_HEADERS] if name not in layout.names]
        layout = T.StructType([*layout.fields, *[T.StructField(n, T.LongType() if n == "seq" else T.StringType()) for n in absent]])
    reader = spark.readStream.schema(layout).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS, enforceSchema=False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(fs.stream_path(spark, source))
    for old, new in LEGACY_HEADERS.items():
        if old in raw.columns:
            either = F.coalesce(new, old) if new in raw.columns else F.col(old)
            raw = raw.withColumn(new, either).drop(old)
    return raw.select(*[name for name in STORED_COLUMNS if name in raw.columns])


def _field(df: DataFrame, name: str) -> T.StructField | None:
    for f in df.schema.fields:
        if f.name == name:
            return f
    return None


def to_stored_text(df: DataFrame) -> DataFrame:
    """One export in the current stored layout, every sheet column as text.

    Older headers are renamed to the current spelling; a numeric ``Betrag`` is
    written as its shortest round-trip text. Missing stored columns are null.
    Extra columns are dropped: this is the plain sheet view.
    """
    out = []
    for name in STORED_COLUMNS:
        source = name
        if _field(df, source) is None:
            source = next((old for old, new in LEGACY_HEADERS.items() if new == name and _field(df, old)), None)
        if source is None:
            out.append(F.lit(None).cast("long" if name == "seq" else "string").alias(name))
            continue
        field = _field(df, source)
        column = F.col(f"`{source}`")
        if name == "seq":
            out.append(column.cast("long").alias(name))
        elif name == "Betrag":
            out.append(number_text(column, field.dataType).alias(name))
        else:
            out.append(column.cast("string").alias(name))
    return df.select(*out)


def read_ledger(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Every stored booking of several exports as text under the current
    headers, bound by header name; copies stay."""
    frames = [to_stored_text(read_export(spark, p, fmt)) for p in paths]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def rename_headers(df: DataFrame) -> DataFrame:
    """Map stored headers (either spelling) to working names; absent headers
    are ignored and other columns pass through unchanged."""
    mapping = {old: new for old, new in WORKING_NAMES.items() if _field(df, old) is not None}
    return df.withColumnsRenamed(mapping)


def conform(df: DataFrame) -> DataFrame:
    """Give an export the five working columns (plus ``seq``), adding any that
    is missing as null; extra columns are kept after them.

    ``amount_text`` keeps its stored type here (text, or a number for older
    exports); parsing decides how to read it.
    """
    renamed = rename_headers(df)
    present = set(renamed.columns)
    additions = {c: F.lit(None).cast("string") for c in EXPECTED_WORKING if c not in present}
    if "seq" not in present:
        additions["seq"] = F.lit(None).cast("long")
    conformed = renamed.withColumns(additions) if additions else renamed
    leading = ["seq"] + EXPECTED_WORKING
    extras = [c for c in conformed.columns if c not in leading]
    return conformed.select(
        F.col("seq").cast("long").alias("seq"),
        *[F.col(c) for c in EXPECTED_WORKING],
        *[F.col(f"`{c}`") for c in extras],
    )


def working_text(df: DataFrame) -> DataFrame:
    """Conformed export with ``amount_text`` as text (numbers written as in the
    stored text view); the six working columns only."""
    conformed = conform(df)
    field = _field(conformed, "amount_text")
    return conformed.select(
        "seq",
        "date_text",
        "time_text",
        "account",
        "action",
        number_text(F.col("amount_text"), field.dataType).alias("amount_text"),
    )
