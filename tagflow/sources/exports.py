"""Raw CSV export lines: header removal, quote-aware splitting, typing and quarantine.

Exports reach the jobs as one row per physical line (``export_file, line_no, line``).
Each line is classified exactly once as a header line, a valid read or a reject:

* header: equal to its file's line 1 (exactly; an upper-case copy is not a header);
* reject: fewer than 14 fields (``short``), an empty serial (``no_serial``) or a time
  that is not ``M/d/yy H:mm[:ss]`` (``bad_time``), the first that applies;
* read: everything else, typed by field position.

Splitting is quote-aware (RFC 4180 style: fields may be enclosed in double quotes and
a doubled quote inside stands for one) and runs as native regular-expression functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.timeparse import export_time, sold_flag
from tagflow.sources.tables import BROADCAST_ROW_LIMIT, spread
from tagflow.sources.workspace import materialize, path_name

# Field positions of an export line, as its header names them:
# epc,event_time,reader,antenna,status,zone,rssi,product_group,sku,price,store,brand,description,department
SERIAL, TIME, STATUS, ZONE, PRODUCT_GROUP, BRAND, DEPARTMENT = 0, 1, 4, 5, 7, 11, 13
MIN_FIELDS = 14

# One CSV field, preceded by its separator: a quoted field with doubled quotes inside,
# or a run of non-comma characters.  Possessive quantifiers keep long quoted texts
# from backtracking.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'

READ_COLUMNS = [
    "export_file",
    "line_no",
    "serial",
    "ts",
    "sold",
    "zone",
    "product_group",
    "brand",
    "department",
]
REJECT_COLUMNS = ["export_file", "line_no", "line", "reason"]


def split_fields(line: Column) -> Column:
    """Quote-aware split of a CSV line into its raw fields (quotes still on).

    Only lines that hold a quote need the pattern; the others are cut at their commas.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def field_value(raw: Column) -> Column:
    """Unquote one raw field; an empty field is null.  No trimming."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    text = F.when(
        quoted, F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(raw)
    return F.when(text != "", text)


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each export file: ``export_file, header``."""
    return (
        lines.where(F.col("line_no") == 1)
        .select("export_file", F.col("line").alias("header"))
        .dropDuplicates(["export_file"])
    )


def header_lookup(lines: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Line 1 of each file as a broadcast lookup, or a plain frame beyond ``limit`` files.

    A broadcast brings the small side to the driver anyway, so the line-1 rows are
    collected once (reading at most ``limit + 1`` of them) and broadcast from there; the
    main job then does not compute them again.  With more files than ``limit`` the
    lookup stays distributed and the planner joins by shuffle.
    """
    rows = lines.where(F.col("line_no") == 1).select("export_file", "line").limit(limit + 1).collect()
    if len(rows) > limit:
        return file_headers(lines)
    first = {}
    for r in rows:
        first.setdefault(r["export_file"], r["line"])
    spark = lines.sparkSession
    table = spark.createDataFrame(sorted(first.items()), "export_file string, header string")
    return F.broadcast(table)


def drop_headers(lines: DataFrame) -> DataFrame:
    """``lines`` without those that equal the first line of their file."""
    found = lines.join(header_lookup(lines), "export_file", "left")
    return found.where(~F.coalesce(F.col("line") == F.col("header"), F.lit(False))).drop("header")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify every export line once.

    Returns the lines with ``outcome`` ('header', 'read' or 'reject'), ``reason`` for
    rejects, the typed read columns (null unless the line is a read) and the raw ``status``.
    """
    joined = spread(lines).join(header_lookup(lines), "export_file", "left")
    # Three projections: split once, unquote each field once, then type.  Keeping them
    # apart stops the optimizer from inlining the split into every field expression.
    split = joined.select(
        "export_file",
        "line_no",
        "line",
        (F.col("header").isNotNull() & (F.col("line") == F.col("header"))).alias("_is_header"),
        split_fields(F.col("line")).alias("_fields"),
    )
    fields = F.col("_fields")
    unquoted = split.select(
        "export_file",
        "line_no",
        "line",
        "_is_header",
        F.size(fields).alias("_n_fields"),
        *[field_value(F.get(fields, i)).alias(f"_f{i}") for i in (SERIAL, TIME, STATUS, ZONE, PRODUCT_GROUP, BRAND, DEPARTMENT)],
    )
    staged = unquoted.select(
        "export_file",
        "line_no",
        "line",
        "_is_header",
        "_n_fields",
        F.col(f"_f{SERIAL}").alias("serial"),
        export_time(F.col(f"_f{TIME}")).alias("ts"),
        sold_flag(F.col(f"_f{STATUS}")).alias("sold"),
        F.col(f"_f{STATUS}").alias("status"),
        F.col(f"_f{ZONE}").alias("zone"),
        F.col(f"_f{PRODUCT_GROUP}").alias("product_group"),
        F.col(f"_f{BRAND}").alias("brand"),
        F.col(f"_f{DEPARTMENT}").alias("department"),
    )
    reason = (
        F.when(F.col("_is_header"), F.lit(None).cast("string"))
        .when(F.col("_n_fields") < MIN_FIELDS, F.lit("short"))
        .when(F.col("serial").isNull(), F.lit("no_serial"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    outcome = (
        F.when(F.col("_is_header"), F.lit("header"))
        .when(reason.isNotNull(), F.lit("reject"))
        .otherwise(F.lit("read"))
    )
    row = F.struct(
        F.col("export_file"),
        F.col("line_no"),
        F.col("line"),
        outcome.alias("outcome"),
        reason.alias("reason"),
        *[F.col(c) for c in READ_COLUMNS[2:]],
        F.col("status"),
    )
    # Emitting the classified row through a generator keeps later filters on
    # ``outcome`` above it: pushed below, they would parse every line a second time.
    return staged.select(F.inline(F.array(row)))


def export_reads(lines: DataFrame) -> DataFrame:
    """Typed sightings of the valid export lines; repeated lines are all kept."""
    return classify_lines(lines).where(F.col("outcome") == "read").select(*READ_COLUMNS)


def export_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither header lines nor valid reads, with the first failing reason."""
    return classify_lines(lines).where(F.col("outcome") == "reject").select(*REJECT_COLUMNS)


def read_export_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read all export files under ``folder`` as lines: ``export_file, line_no, line``.

    ``export_file`` is the path below ``folder``, ``line_no`` the 1-based position in the
    file.  A large file is read by several tasks: each numbers the lines of its own part, and
    the line counts of the parts before it are added.  The lines are written once in between,
    so that counts and numbers come from the same division into parts.
    """
    root = f"{path_name(spark, folder)}/"
    # File paths arrive with escapes such as %20, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    value = F.col("value")
    parts = materialize(
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder).select(
            F.substr(path, F.locate(root, path) + len(root)).alias("export_file"),
            F.col("_metadata.file_block_start").alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
            F.when(F.endswith(value, F.lit("\r")), F.left(value, F.length(value) - 1)).otherwise(value).alias("line"),
        )
    )
    counts = parts.groupBy("export_file", "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("export_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "export_file", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    numbered = parts.join(offsets, ["export_file", "_part"])
    return numbered.select("export_file", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")
