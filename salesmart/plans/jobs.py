"""The daily jobs of the lakehouse, each a function of explicit arguments.

    source -> raw snapshot -> stage snapshot -> seven mart tables -> serving

Every step takes the run date as an argument (no clock reads), replaces only
what it owns, and can be rerun: rerunning a day after a stop at any step
leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import model, quality, summaries
from salesmart.operators.sellers import OK, classify_seller_lines, consolidate_sellers, reply_outcome
from salesmart.operators.snapshots import fact_by_run_date
from salesmart.schemas import (
    CATEGORIA,
    MART_TABLES,
    SERVING_NAMES,
    TOTAL,
    USUARIO,
    VENDA,
    conform,
)
from salesmart.session import checkpoint, written
from salesmart.sources import fs
from salesmart.sources.files import copy_files
from salesmart.sources.http import Fetcher, drop_empty_payloads, keyed_fetch
from salesmart.sources.tables import read_json
from salesmart.sources.lake import (
    MissingSnapshotError,
    as_date,
    day_path,
    overwrite_table,
    select_day,
    snapshot_read,
    snapshot_write,
    write_json_lines,
)

log = logging.getLogger("salesmart.jobs")

SALES, SELLERS, CATEGORIES = "venda", "usuario", "categoria"


class SourceLandedNothing(RuntimeError):
    """Raised when a source lands no rows (or no file) for a run date."""


def record_schema(spark: SparkSession, df: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Record the schema a job read, as JSON ``[[column, type], ...]``.

    Each record is a new numbered file in ``folder`` (nothing is replaced);
    :func:`read_schema_record` returns the latest.
    """
    cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    fs.publish_pointer(spark, folder, json.dumps(cols))
    return cols


def read_schema_record(spark: SparkSession, folder: str) -> list[list[str]] | None:
    text = fs.read_pointer(spark, folder)
    return json.loads(text) if text is not None else None


def schema_record_path(zone: str, dataset: str, run_date) -> str:
    return f"{zone.rstrip('/')}/_schemas/{dataset}/run_date={as_date(run_date).isoformat()}"


# ---------------------------------------------------------------- landing

def extract_snapshot(source: DataFrame, raw_zone: str, dataset: str, run_date,
                     schema=VENDA) -> str:
    """Copy a whole source table (typically ``read_jdbc_table``) into the raw
    zone as one run date's snapshot: rows unchanged, repeats kept."""
    body = conform(source, schema) if schema is not None else source
    return snapshot_write(body, raw_zone, dataset, run_date)


@dataclass
class SellerIngest:
    records_path: str | None
    replies_path: str
    failures_path: str
    failed_count: int


def ingest_sellers(spark: SparkSession, keys: DataFrame, fetch: Fetcher, raw_zone: str, run_date,
                   dataset: str = SELLERS, partitions: int = 8, concurrency: int = 4,
                   retries: int = 2, backoff: float = 0.5) -> SellerIngest:
    """Fetch every seller id and land the usable replies as JSON lines.

    The replies are written once to the raw zone before anything reads them,
    so a rerun task downstream never fetches again. Failed ids and their count
    are recorded; nothing is landed when there are no records.
    """
    replies_path = day_path(raw_zone, f"{dataset}_replies", run_date)
    keyed_fetch(keys, fetch, partitions=partitions, concurrency=concurrency,
                retries=retries, backoff=backoff).write.mode("overwrite").parquet(replies_path)
    replies = spark.read.parquet(replies_path)
    failures_path = day_path(raw_zone, f"{dataset}_fetch_failures", run_date)
    failures = replies.where(F.col("error").isNotNull()).select("id", "status", "error", "attempts")
    failures.write.mode("overwrite").parquet(failures_path)
    failed = quality.row_count(spark.read.parquet(failures_path))
    if failed:
        log.warning("%d seller ids failed to fetch for %s", failed, as_date(run_date))
    records_path = day_path(raw_zone, dataset, run_date)
    records = drop_empty_payloads(replies)
    landed = write_json_lines(records, records_path)
    if not landed and fs.exists(spark, records_path):  # an earlier run's records of the day
        records.write.mode("overwrite").json(records_path)
    return SellerIngest(records_path if landed else None, replies_path, failures_path, failed)


def fetch_missing_sellers(spark: SparkSession, sales: DataFrame, earlier_replies: DataFrame, fetch: Fetcher,
                          raw_zone: str, run_date, **options) -> DataFrame:
    """Fetch only the sellers that a day's sales name and no earlier run could fetch.

    ``earlier_replies`` has the ``id``, ``status`` and ``body`` of all replies before the day.
    Names and failures are landed as by :func:`ingest_sellers`, which takes ``options``. Returns
    each requested ``id`` with its ``nome`` (NULL if it stays nameless) and its sales and revenue.
    """
    of_seller = sales.where("id_funcionario IS NOT NULL").groupBy(F.col("id_funcionario").alias("id")).agg(
        F.count("*").alias("vendas"), F.coalesce(F.sum("venda"), F.lit(0)).cast(TOTAL).alias("total_vendas"))
    fetched = earlier_replies.where(reply_outcome(F.col("status"), F.col("body")) == OK).select("id").distinct()
    missing = written(of_seller.join(fetched, "id", "left_anti"), "missing-sellers")
    landed = ingest_sellers(spark, missing.select("id"), fetch, raw_zone, run_date, **options)
    if landed.records_path is None:
        return missing.select("id", F.lit(None).cast("string").alias("nome"), "vendas", "total_vendas")
    return missing.join(read_landed_records(spark, raw_zone, run_date), "id", "left").select(
        "id", "nome", "vendas", "total_vendas")


def read_landed_records(spark: SparkSession, raw_zone: str, run_date, dataset: str = SELLERS) -> DataFrame:
    """Landed seller records of a day, read with the declared schema."""
    return snapshot_read(spark, raw_zone, dataset, run_date, fmt="json", schema=USUARIO)


def read_landed_lines(spark: SparkSession, raw_zone: str, run_date, dataset: str = SELLERS) -> DataFrame:
    """Landed JSON lines of a day as ``(run_date, line)`` text (no parsing, no inference)."""
    lines = snapshot_read(spark, raw_zone, dataset, run_date, fmt="text")
    return lines.select(F.lit(as_date(run_date)).alias("run_date"), F.col("value").alias("line"))


def ingest_file(spark: SparkSession, uri: str, raw_zone: str, dataset: str, run_date) -> DataFrame:
    """Copy a remote file byte for byte into the raw zone under the run date.

    Returns the manifest ``(uri, path, length, error)``; an empty or failed
    download stores nothing and carries its error.
    """
    manifest = copy_files(spark, [uri], day_path(raw_zone, dataset, run_date))
    return checkpoint(manifest)


# ---------------------------------------------------------------- staging

def stage_snapshot(spark: SparkSession, raw_zone: str, stage_zone: str, dataset: str, run_date,
                   fmt: str = "parquet", files: list[str] | None = None) -> str:
    """Raw snapshot of a day to the stage zone, rows unchanged.

    Fails when the day was never landed; records the schema it read. With ``files``
    only those are read, so copies that an earlier run landed under other names
    do not count again.
    """
    day = (spark.read.format(fmt).load(files) if files else
           snapshot_read(spark, raw_zone, dataset, run_date, fmt=fmt))
    record_schema(spark, day, schema_record_path(stage_zone, dataset, run_date))
    return snapshot_write(day, stage_zone, dataset, run_date)


def stage_snapshot_table(spark: SparkSession, snapshots: DataFrame, stage_zone: str, dataset: str,
                         run_date) -> str:
    """The same as :func:`stage_snapshot` for a raw zone kept as one table
    with a ``run_date`` column."""
    day = select_day(snapshots, run_date)
    record_schema(spark, day, schema_record_path(stage_zone, dataset, run_date))
    return snapshot_write(day, stage_zone, dataset, run_date)


def stage_json(spark: SparkSession, raw_zone: str, stage_zone: str, dataset: str, run_date,
               schema=USUARIO, multi_line: bool = False) -> str:
    """Landed JSON of a day to stage Parquet with a declared schema (no
    inference pass, no cleaning). Fails when the day was never landed."""
    path = day_path(raw_zone, dataset, run_date)
    if not fs.exists(spark, path):
        raise MissingSnapshotError(f"no {dataset} landed for {as_date(run_date)} at {path}")
    day = read_json(spark, path, schema=schema, multi_line=multi_line)
    record_schema(spark, day, schema_record_path(stage_zone, dataset, run_date))
    return snapshot_write(day, stage_zone, dataset, run_date)


@dataclass
class SellerStage:
    path: str
    quarantine_path: str
    bad_count: int


def stage_seller_lines(spark: SparkSession, lines: DataFrame, stage_zone: str, run_date,
                       dataset: str = SELLERS) -> SellerStage:
    """Parse one day's landed seller lines into stage rows ``(run_date, id, nome)``.

    Lines that do not parse go to a quarantine snapshot with their reason;
    their count is reported.
    """
    day = as_date(run_date)
    classified = classify_seller_lines(lines.where(F.col("run_date") == F.lit(day)))
    good = classified.where(F.col("reason").isNull()).select(
        F.lit(day).alias("run_date"), "id", "nome")
    bad = classified.where(F.col("reason").isNotNull()).select("run_date", "line", "reason")
    path = snapshot_write(good, stage_zone, dataset, day)
    record_schema(spark, good, schema_record_path(stage_zone, dataset, day))
    quarantine_path = day_path(stage_zone, f"{dataset}_quarantine", day)
    bad.write.mode("overwrite").parquet(quarantine_path)
    bad_count = quality.row_count(spark.read.parquet(quarantine_path))
    if bad_count:
        log.warning("%d seller lines quarantined for %s", bad_count, day)
    return SellerStage(path, quarantine_path, bad_count)


def consolidate_seller_table(spark: SparkSession, sellers: DataFrame, replies: DataFrame, lines: DataFrame,
                             stage_zone: str, run_date, dataset: str = "usuario_consolidado") -> tuple[str, int]:
    """Write one record per seller from all landed sources as the seller table of a run date.

    Returns its path and how many sellers were carried over from earlier days.
    """
    path = snapshot_write(consolidate_sellers(sellers, replies, lines, run_date), stage_zone, dataset, run_date)
    carried = quality.row_count(spark.read.parquet(path).where("carried"))
    log.info("%d sellers carried over to %s", carried, as_date(run_date))
    return path, carried


# ---------------------------------------------------------------- marts

# The column whose total describes each mart table after a build.
MART_TOTAL_COLUMNS = {
    "fato_venda": "valor_venda",
    "dim_categoria": "id_categoria",
    "dim_usuario": "id_usuario",
    "dim_data": "id_data",
    "total_vendas_por_usuario": "total_vendas",
    "quantidade_vendas_por_categoria": "quantidade_vendas",
    "media_vendas_por_categoria": "media_vendas",
}


def _keyed_totals(fact: DataFrame) -> DataFrame:
    """One aggregation over the fact for every keyed output: per seller, per
    category and per date key. The result has one row per key, so it is small;
    it is checkpointed and shared by four outputs."""
    agg = (fact.groupingSets([["id_usuario"], ["id_categoria"], ["id_data"]],
                             "id_usuario", "id_categoria", "id_data")
           .agg(F.grouping_id().alias("gid"),
                F.sum("valor_venda").alias("amount_sum"),
                F.count("valor_venda").alias("amount_count"),
                F.count("id_venda").alias("id_count")))
    return checkpoint(agg)


def _date_from_key(key) -> "F.Column":
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int"))


def build_mart_frames(sales: DataFrame, sellers: DataFrame, categories: DataFrame,
                      fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven mart tables, sharing one keyed aggregation of the fact.

    ``fact`` may be the fact table already written (then the sales are not
    scanned again); otherwise it is derived from ``sales``.
    """
    fact = fact if fact is not None else model.fato_venda(sales)
    keyed = _keyed_totals(fact)
    seller_totals = keyed.where((F.col("gid") == 3) & F.col("id_usuario").isNotNull()).select(
        F.col("id_usuario").alias("id_funcionario"), "amount_sum", "amount_count", "id_count")
    category_totals = keyed.where((F.col("gid") == 5) & F.col("id_categoria").isNotNull()).select(
        "id_categoria", "amount_sum", "amount_count", "id_count")
    date_keys = keyed.where(F.col("gid") == 6).select("id_data")
    d = _date_from_key(F.col("id_data"))
    dim_data = date_keys.select(
        "id_data", d.alias("data"), F.dayofmonth(d).alias("dia"), F.month(d).alias("mes"),
        F.year(d).alias("ano"), F.quarter(d).alias("trimestre"))
    return {
        "fato_venda": fact,
        "dim_categoria": model.dim_categoria(categories),
        "dim_usuario": model.dim_usuario(sellers),
        "dim_data": dim_data,
        "total_vendas_por_usuario": summaries.summarise_sellers(sellers, seller_totals),
        "quantidade_vendas_por_categoria": summaries.summarise_category_counts(categories, category_totals),
        "media_vendas_por_categoria": summaries.summarise_category_means(categories, category_totals),
    }


def mart_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(table_name, row_count, column_total)`` of written mart tables, read back."""
    parts = []
    for name in MART_TABLES:
        df = spark.read.parquet(paths[name])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.sum(F.col(MART_TOTAL_COLUMNS[name]).cast("double")).alias("column_total"))
                     .select(F.lit(name).alias("table_name"), "row_count", "column_total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_marts(spark: SparkSession, sales: DataFrame, sellers: DataFrame, categories: DataFrame,
                analytics_root: str) -> tuple[dict[str, str], DataFrame]:
    """Write the seven mart tables, each replaced whole; return their paths and
    the read-back report.

    The fact is written first and read back for the keyed aggregation, so the
    sales are scanned once for all seven outputs.
    """
    root = analytics_root.rstrip("/")
    paths = {name: f"{root}/{name}" for name in MART_TABLES}
    overwrite_table(model.fact_layout(model.fato_venda(sales)), paths["fato_venda"])
    fact = spark.read.parquet(paths["fato_venda"])
    frames = build_mart_frames(sales, sellers, categories, fact=fact)
    for name in MART_TABLES:
        if name != "fato_venda":
            overwrite_table(frames[name], paths[name])
    return paths, mart_report(spark, paths)


def build_marts_for_day(spark: SparkSession, stage_zone: str, analytics_root: str,
                        run_date) -> tuple[dict[str, str], DataFrame]:
    """Build the marts from one run date's three stage snapshots; fails when
    one of them is missing."""
    sales = conform(snapshot_read(spark, stage_zone, SALES, run_date), VENDA)
    sellers = conform(snapshot_read(spark, stage_zone, SELLERS, run_date), USUARIO)
    categories = conform(snapshot_read(spark, stage_zone, CATEGORIES, run_date), CATEGORIA)
    return build_marts(spark, sales, sellers, categories, analytics_root)


# ---------------------------------------------------------------- publishing

def _require_marts(spark: SparkSession, paths: dict[str, str]) -> None:
    missing = [n for n, p in paths.items() if not fs.exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"mart tables missing, nothing published: {missing}")


def publish_marts_jdbc(spark: SparkSession, paths: dict[str, str], url: str,
                       properties: dict[str, str], names: dict[str, str] = SERVING_NAMES,
                       truncate: bool = False) -> DataFrame:
    """Copy the seven mart tables into a database under their serving names.

    All seven must exist before anything is written; the fact's rows are
    counted first; each serving table is overwritten in turn and the first
    failure stops the publish (rerunning recovers). Returns
    ``(serving_name, row_count)`` read back from the database.
    """
    from salesmart.sources.jdbc import write_jdbc_table

    _require_marts(spark, paths)
    fact_rows = quality.row_count(spark.read.parquet(paths["fato_venda"]))
    log.info("publishing %d fact rows", fact_rows)
    for name in MART_TABLES:
        write_jdbc_table(spark.read.parquet(paths[name]), url, names[name], properties,
                         truncate=truncate)
    counts = [(names[n], int(spark.read.format("jdbc").options(url=url, dbtable=names[n], **properties)
                             .load().count())) for n in MART_TABLES]
    return spark.createDataFrame(counts, "serving_name string, row_count bigint")


CURRENT_POINTER = "_published"


def publish_marts_atomically(spark: SparkSession, paths: dict[str, str], serving_root: str,
                             run_date, names: dict[str, str] = SERVING_NAMES, copy: bool = True) -> str:
    """Publish all seven serving tables as one version.

    A new pointer file is added only after the whole version exists, so
    readers that resolve the latest pointer once
    (:func:`read_serving`) see all seven tables of one run date, never a mix.

    With ``copy`` the tables are copied into a new version folder first,
    which isolates readers from later rebuilds of the same mart paths.
    Without it the pointer names ``paths`` directly. That is a zero-copy
    publish for builds written to a fresh folder per run
    (:func:`versioned_analytics_root`), which are never overwritten.
    """
    _require_marts(spark, paths)
    day = as_date(run_date)
    version = f"{day.isoformat()}-{uuid.uuid4().hex[:8]}"
    if copy:
        base = f"{serving_root.rstrip('/')}/versions/{version}"
        tables = {names[n]: f"{base}/{names[n]}" for n in MART_TABLES}
        for name in MART_TABLES:
            overwrite_table(spark.read.parquet(paths[name]), tables[names[name]])
    else:
        tables = {names[n]: paths[n] for n in MART_TABLES}
    fs.publish_pointer(spark, f"{serving_root.rstrip('/')}/{CURRENT_POINTER}",
                       json.dumps({"version": version, "run_date": day.isoformat(), "tables": tables}))
    return version


def versioned_analytics_root(analytics_zone: str, run_date) -> str:
    """A fresh folder for one build's mart tables (for zero-copy publishing)."""
    return f"{analytics_zone.rstrip('/')}/builds/{as_date(run_date).isoformat()}-{uuid.uuid4().hex[:8]}"


def _published(spark: SparkSession, serving_root: str) -> dict:
    text = fs.read_pointer(spark, f"{serving_root.rstrip('/')}/{CURRENT_POINTER}")
    if text is None:
        raise FileNotFoundError(f"nothing published under {serving_root}")
    return json.loads(text)


def read_serving(spark: SparkSession, serving_root: str) -> tuple[dict, dict[str, DataFrame]]:
    """The current serving version and its seven tables (resolved once)."""
    meta = _published(spark, serving_root)
    return meta, {n: spark.read.parquet(p) for n, p in meta["tables"].items()}


def serving_report(spark: SparkSession, serving_root: str) -> DataFrame:
    """``(serving_name, run_date, row_count)`` of the published version."""
    meta, tables = read_serving(spark, serving_root)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("serving_name"),
                     F.lit(dt.date.fromisoformat(meta["run_date"])).alias("run_date"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_serving(spark: SparkSession, paths: dict[str, str], serving_root: str, run_date,
                  names: dict[str, str] = SERVING_NAMES) -> DataFrame:
    """Whether each table that readers get is of ``run_date`` and as long as its mart.

    Returns ``serving_name``, ``run_date`` (of the publish or build whose folder holds
    the table), ``mart_rows`` (of the mart in ``paths``), ``serving_rows`` and
    ``consistent``. A missing serving table has neither run date nor rows.
    """
    tables = _published(spark, serving_root)["tables"]

    def side(name: str, path: str, column: str) -> DataFrame:
        folder = re.fullmatch(r"(\d{4}-\d\d-\d\d)-[0-9a-f]{8}", path.rstrip("/").split("/")[-2])
        day = folder[1] if folder and column == "serving_rows" else None
        n = {c: F.col("n") if c == column else F.lit(None).cast("bigint") for c in ("mart_rows", "serving_rows")}
        return spark.read.parquet(path).agg(F.count("*").alias("n")).select(
            F.lit(names[name]).alias("serving_name"), F.lit(day).cast("date").alias("run_date"),
            *(value.alias(c) for c, value in n.items()))

    sides = [side(name, paths[name], "mart_rows") for name in MART_TABLES]
    sides += [side(name, tables[names[name]], "serving_rows") for name in MART_TABLES
              if names[name] in tables and fs.exists(spark, tables[names[name]])]
    same = (F.col("run_date") == F.lit(as_date(run_date))) & (F.col("mart_rows") == F.col("serving_rows"))
    return reduce(DataFrame.unionByName, sides).groupBy("serving_name").agg(
        *(F.max(c).alias(c) for c in ("run_date", "mart_rows", "serving_rows"))).withColumn(
        "consistent", F.coalesce(same, F.lit(False)))


# ---------------------------------------------------------------- backfill

def backfill_fact(snapshots: DataFrame, out_path: str, run_dates: list | None = None) -> str:
    """Rebuild the fact of past run dates from the raw snapshots.

    Each day's fact depends on that day's rows only. The output is partitioned
    by run date and written with dynamic partition overwrite, so only the
    days rebuilt are replaced and rerunning a day is idempotent. A day named in
    ``run_dates`` that has no rows any more is left empty.
    """
    rows = snapshots
    if run_dates:
        rows = rows.where(F.col("run_date").isin([as_date(d) for d in run_dates]))
    (fact_by_run_date(rows).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(out_path))
    if run_dates:
        found = {r[0] for r in rows.select("run_date").distinct().collect()}
        for day in {as_date(d) for d in run_dates} - found:
            path = f"{out_path.rstrip('/')}/run_date={day.isoformat()}"
            if fs.exists(spark := snapshots.sparkSession, path):
                fact_by_run_date(spark.createDataFrame([], snapshots.schema)).drop("run_date").write.mode(
                    "overwrite").parquet(path)
    return out_path


# ---------------------------------------------------------------- end to end

@dataclass
class DailySources:
    """Where one run date's inputs come from.

    ``sales`` is the source table as the database returns it (for instance
    ``read_jdbc_table``); ``seller_keys`` the ids to fetch with ``fetch``;
    ``category_uri`` the remote category file.
    """

    sales: DataFrame
    seller_keys: DataFrame
    fetch: Fetcher
    category_uri: str
    fetch_options: dict = field(default_factory=dict)


@dataclass
class DailyRun:
    run_date: dt.date
    mart_paths: dict[str, str]
    report: DataFrame
    failed_sellers: int
    quarantined_lines: int
    serving_version: str | None


Publisher = Callable[[SparkSession, dict[str, str], dt.date], str]


def daily_refresh(spark: SparkSession, sources: DailySources, lake_root: str, run_date,
                  publisher: Publisher | None = None, strict: bool = False,
                  publish: bool = True) -> DailyRun:
    """Run one run date end to end: land, stage, build, validate, publish.

    Every step uses the same explicit run date and overwrites only that day, and
    the marts are built in a folder of their own, which readers get without a
    copy. Rerunning the day after a stop at any step, or twice, leaves the same tables. A source that lands nothing fails the run.
    The marts are published atomically to ``<lake_root>/serving`` unless
    another ``publisher`` (for instance a JDBC one) is given or ``publish``
    is off; with ``strict`` a broken constraint stops the run before it.
    """
    day = as_date(run_date)
    root = lake_root.rstrip("/")
    raw, stage, analytics = f"{root}/raw", f"{root}/stage", f"{root}/analytics"

    extract_snapshot(sources.sales, raw, SALES, day)
    if spark.read.parquet(day_path(raw, SALES, day)).isEmpty():
        raise SourceLandedNothing(f"sales landed no rows for {day}")

    sellers = ingest_sellers(spark, sources.seller_keys, sources.fetch, raw, day,
                             **sources.fetch_options)
    if sellers.records_path is None:
        raise SourceLandedNothing(f"seller fetch landed no records for {day}")

    manifest = ingest_file(spark, sources.category_uri, raw, CATEGORIES, day)
    category_file = manifest.first()  # one row, for the one file
    if category_file["error"] is not None:
        raise SourceLandedNothing(f"category file not landed for {day}: {category_file['error']}")

    stage_snapshot(spark, raw, stage, SALES, day)
    lines = read_landed_lines(spark, raw, day)
    seller_stage = stage_seller_lines(spark, lines, stage, day)
    stage_snapshot(spark, raw, stage, CATEGORIES, day, files=[category_file["path"]])

    sales = conform(snapshot_read(spark, stage, SALES, day), VENDA)
    staged_sellers = conform(snapshot_read(spark, stage, SELLERS, day), USUARIO)
    categories = conform(snapshot_read(spark, stage, CATEGORIES, day), CATEGORIA)
    paths, report = build_marts(spark, sales, staged_sellers, categories,
                                versioned_analytics_root(analytics, day))

    if strict:
        frames = {n: spark.read.parquet(p) for n, p in paths.items()}
        quality.validate_marts(frames, strict=True)

    version = None
    if publish:
        if publisher is None:
            version = publish_marts_atomically(spark, paths, f"{root}/serving", day, copy=False)
        else:
            version = publisher(spark, paths, day)
    return DailyRun(day, paths, report, sellers.failed_count, seller_stage.bad_count, version)


__all__ = [
    "MissingSnapshotError", "SourceLandedNothing", "extract_snapshot", "ingest_sellers",
    "ingest_file", "stage_snapshot", "stage_snapshot_table", "stage_seller_lines",
    "build_mart_frames", "build_marts", "build_marts_for_day", "mart_report",
    "publish_marts_jdbc", "publish_marts_atomically", "read_serving", "serving_report",
    "check_serving",
    "backfill_fact", "DailySources", "daily_refresh", "stage_json", "versioned_analytics_root",
]
