"""Jobs that store their results: the end-to-end scoring run and the daily refreshes.

Stored tables live in a :class:`~panelrank.sources.tables.TableStore`.  Each
stage is written and read back before the next, which cuts the lineage (a lost
executor recomputes from the last stored table, not from the landed feed) and
gives every stage a durable output.  Overwrites make a rerun idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from panelrank.functions.dates import parse_trade_date
from panelrank.functions.numeric import finite_or_null
from panelrank.operators.cleaning import (
    FUND_BAR_COLUMNS,
    INDEX_BAR_COLUMNS,
    QUARANTINE_COLUMNS,
    STOCK_BAR_COLUMNS,
    bar_quarantine,
    clean_fund_bars,
    clean_index_bars,
    clean_stock_daily,
    invalid_dated,
    quarantine_reasons,
    valid_dated,
)
from panelrank.operators.factors import FACTOR_COLUMNS, factor_table, series_window
from panelrank.operators.ic import ic_long, rolling_ic
from panelrank.operators.industry import loss_ratio
from panelrank.operators.loads import as_of_date, landing_report, merged_bars, new_rows, replay_runs, snapshot_load
from panelrank.operators.membership import industry_member_list, load_universe, member_etf_map
from panelrank.operators.panel import first_by
from panelrank.operators.scoring import daily_scores, robust_scores
from panelrank.plans.loads import AS_OF, landing_candidates
from panelrank.session import fresh_dir, materialize
from panelrank.sources.landed import LandedTables
from panelrank.sources.tables import TableStore, typed_columns

# Declared column types of the stored IC table.
IC_SCHEMA = StructType(
    [
        StructField("ts_code", StringType()),
        StructField("trade_date", DateType()),
        StructField("factor", StringType()),
        StructField("ts_ic", DoubleType()),
    ]
)
# Declared column types of the stored robust score table.
ROBUST_SCHEMA = StructType(
    [
        StructField("ts_code", StringType()),
        StructField("trade_date", DateType()),
        StructField("etf_score", DoubleType()),
        StructField("robust_z", DoubleType()),
        StructField("score_rank", DoubleType()),
        StructField("signal", IntegerType()),
    ]
)
KEY = ["ts_code", "trade_date"]
#: Present closes before a bar that its factors can depend on, and rows of the IC window.
FACTOR_CLOSES, IC_ROWS = 22, 60


def quarantine_bad_dates(raw: DataFrame, source: str) -> DataFrame:
    """Landed rows whose trade_date names no calendar day."""
    return quarantine_reasons(raw, source).where(F.col("reason") == "bad_date").select(*QUARANTINE_COLUMNS)


def write_scoring_tables(raw: DataFrame, store: TableStore) -> dict[str, str]:
    """Compute every stored table of the scoring chain from landed ETF bars, into new folders.

    Returns the folder of each table; nothing is current yet.  Each stage reads what the
    one before wrote.  ``etf_ts_ic`` and ``etf_score_robust`` have declared types.
    """
    folders: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        folders[name] = store.write_version(name, df)
        return store.spark.read.schema(df.schema).parquet(folders[name])

    bars = write("dailyetf", clean_fund_bars(raw))
    wide = write("etf_ic_wide", rolling_ic(write("etf_factors", factor_table(bars)), FACTOR_COLUMNS))
    write("etf_ts_ic", typed_columns(ic_long(wide, FACTOR_COLUMNS), IC_SCHEMA))
    daily = write("etf_score_daily", daily_scores(wide, FACTOR_COLUMNS))
    write("etf_score_robust", typed_columns(robust_scores(daily), ROBUST_SCHEMA))
    return folders


def run_scoring(spark: SparkSession, landed_folder: str, store: TableStore) -> DataFrame:
    """Landed ETF bars -> stored clean bars, factors, ICs, daily and robust scores.

    Writes ``fund_bars_quarantine``, ``dailyetf`` (the clean bars), ``etf_factors``,
    ``etf_ic_wide``, ``etf_ts_ic``, ``etf_score_daily`` and ``etf_score_robust``, makes
    them current together, and exports the last three as CSV.  Returns the stored
    robust scores.
    """
    raw = LandedTables(spark, landed_folder).fund_bars
    folders = write_scoring_tables(raw, store)
    folders["fund_bars_quarantine"] = store.write_version("fund_bars_quarantine", quarantine_bad_dates(raw, "fund_bars"))
    store.publish({name: [folder] for name, folder in folders.items()})
    for name in ("etf_ts_ic", "etf_score_daily", "etf_score_robust"):
        store.export_csv(name, store.read(name))
    return store.read("etf_score_robust")


#: Tables that are released together, with their keys.
RELEASED = {"dailyetf": KEY, "etf_factors": KEY, "etf_ts_ic": [*KEY, "factor"], "etf_score_daily": KEY, "etf_score_robust": KEY}


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """One row: how many keys were added and removed, on how many of the others a value
    changed, and the latest ``trade_date`` of ``new``.

    Numbers differ if they are more than ``tolerance`` apart.  Keys are unique and not null,
    and ``trade_date`` is one of them.
    """
    values = [c for c in new.columns if c not in keys]
    numbers = {name for name, kind in new.dtypes if kind in ("double", "float", "int", "bigint")}
    pair = old.select(*keys, F.struct(*values).alias("_old")).join(new.select(*keys, F.struct(*values).alias("_new")), list(keys), "full")
    before, after = F.col("_old"), F.col("_new")
    differs = F.lit(False)
    for c in values:
        same = F.abs(after[c] - before[c]) <= F.lit(tolerance) if c in numbers else after[c] == before[c]
        differs = differs | ~F.coalesce(same, before[c].isNull() & after[c].isNull())
    both = before.isNotNull() & after.isNotNull()
    return pair.agg(
        F.count_if(before.isNull()).alias("added"), F.count_if(after.isNull()).alias("removed"),
        F.count_if(both & differs).alias("changed"), F.count_if(both & ~differs).alias("unchanged"),
        F.max(F.when(after.isNotNull(), F.col("trade_date"))).alias("last_date"),
    )


def release_scoring_tables(raw: DataFrame, store: TableStore) -> DataFrame:
    """Replace the stored ETF tables together by those computed from ``raw``, and report the changes.

    Readers see either all old tables or all new ones.  A run that stops before the switch
    leaves the old release as it was, and a rerun completes the new one.  A new table
    without rows does not replace the old one.  Returns a row per table: ``table_name``
    and the columns of :func:`table_changes`.
    """
    before = {name: store.read(name) for name in RELEASED if store.exists(name)}
    folders = write_scoring_tables(raw, store)
    empty = {name for name in before if store.spark.read.parquet(folders[name]).isEmpty()}
    store.publish({name: [folder] for name, folder in folders.items() if name not in empty})
    reports = []
    for name, keys in RELEASED.items():
        now = store.read(name)
        changes = table_changes(before.get(name, now.limit(0)), now, keys)
        reports.append(changes.select(F.lit(name).alias("table_name"), "*"))
    return materialize(reduce(DataFrame.unionByName, reports), "release_report")


def stored_tables_release(spark: SparkSession, folder: str, day: str = "2026-06-30") -> DataFrame:
    """What the landing run of ``day`` changes in each stored ETF table, after both releases were made."""
    bars = LandedTables(spark, folder).fund_bars
    store = TableStore(spark, fresh_dir(spark, "releases"))
    midnight = F.lit(f"{day}T00:00:00Z").cast("timestamp")
    release_scoring_tables(bars.where(F.col("landed_at") < midnight), store)
    return release_scoring_tables(bars.where(F.col("landed_at") < midnight + F.expr("interval 24 hours")), store)


def write_partitioned(df: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def _pending_since(fund_bars: DataFrame, store: TableStore, table: str) -> tuple[DataFrame, int | None]:
    """What the landing runs not yet applied to ``table`` touch.

    Returns the earliest day they landed per instrument (``_code, _since``) and the
    number of the last one, None if no run is pending.
    """
    progress = f"{table}_progress"
    pending = fund_bars
    if store.exists(progress):
        done = store.read(progress).agg(F.max("batch_no")).first()[0]
        pending = fund_bars.where(F.col("batch_no") > F.lit(done))
    last = pending.agg(F.max("batch_no")).first()[0]
    since = valid_dated(pending).groupBy(F.col("ts_code").alias("_code")).agg(F.min("trade_date").alias("_since"))
    return since, last


def _with_warm_up(bars: DataFrame, since: DataFrame, closes: int) -> DataFrame:
    """Bars from each instrument's first touched day on, and the bars before it back to
    the ``closes``-th present close.

    Counting closes, not rows, keeps the carried-forward close of the first bars right.
    """
    rows = bars.join(since, F.col("ts_code").eqNullSafe(F.col("_code")))
    later = Window.partitionBy("ts_code").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.count_if((F.col("trade_date") < F.col("_since")) & F.col("close").isNotNull()).over(later)
    return rows.withColumn("_seen", seen).where(F.col("_seen") < F.lit(closes)).select(*bars.columns)


def _touched(rows: DataFrame, since: DataFrame, rows_before: int = 0) -> DataFrame:
    """Rows from each instrument's first touched day on, with ``rows_before`` earlier ones."""
    ahead = F.col("trade_date")
    if rows_before:
        ahead = F.coalesce(F.lead("trade_date", rows_before).over(series_window()), F.lit("9999-12-31").cast("date"))
    dated = rows.withColumn("_ahead", ahead).join(since, F.col("ts_code").eqNullSafe(F.col("_code")))
    return dated.where(F.col("_ahead") >= F.col("_since")).select(*rows.columns)


def _merged_months(store: TableStore, table: str, fresh: DataFrame) -> DataFrame:
    """The stored months that ``fresh`` reaches, with its rows merged in by key.

    ``_changed`` marks rows that are new or differ from the stored ones.
    """
    values = [c for c in fresh.columns if c not in KEY]
    month = (F.year("trade_date") * 100 + F.month("trade_date")).alias("_month")
    rows = materialize(fresh.select(*KEY, month, F.struct(*values).alias("new")), f"{table}_fresh")
    rows = rows.withColumn("old", F.lit(None).cast(rows.schema["new"].dataType))
    if store.exists(table):
        months = [r[0] for r in rows.select("_month").distinct().collect()]
        stored = store.read(table).where(F.col("_month").isin(months)).select(*KEY, "_month", F.struct(*values).alias("old"))
        rows = rows.unionByName(stored, allowMissingColumns=True)
    both = rows.groupBy(*KEY, "_month").agg(F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    merged = both.select(*KEY, "_month", changed.alias("_changed"), F.coalesce("new", "old").alias("row"))
    return materialize(merged.select(*KEY, "row.*", "_month", "_changed"), f"{table}_merge")


def _store_changes(store: TableStore, table: str, merged: DataFrame) -> int:
    """Rewrite the months of ``merged`` that hold a changed row; returns the changed rows."""
    months = {r["_month"]: r["count"] for r in merged.where("_changed").groupBy("_month").count().collect()}
    if months:
        rows = merged.where(F.col("_month").isin(list(months))).drop("_changed")
        write_partitioned(rows.repartition("_month"), store.path(table), "_month")
    return sum(months.values())


def _record_run(spark: SparkSession, store: TableStore, table: str, last_run: int, rows: int) -> None:
    store.append(f"{table}_progress", spark.createDataFrame([(int(last_run), int(rows))], "batch_no long, rows_merged long"))


def refresh_factor_table(spark: SparkSession, fund_bars: DataFrame, store: TableStore) -> int:
    """Apply the landing runs not yet applied to the stored ``etf_factors``; returns rows merged.

    Factors are computed from the first day that those runs touch in each instrument,
    with the bars before it that they look back on.  Only trade months that hold a
    changed row are rewritten.  The first call builds the table.  The run is recorded
    last, so a stopped refresh is simply repeated, and a rerun finds nothing to do.
    """
    since, last_run = _pending_since(fund_bars, store, "etf_factors")
    if last_run is None:
        return 0
    since = materialize(since, "touched_since")
    fresh = factor_table(_with_warm_up(clean_fund_bars(fund_bars), since, FACTOR_CLOSES))
    n = _store_changes(store, "etf_factors", _merged_months(store, "etf_factors", _touched(fresh, since)))
    _record_run(spark, store, "etf_factors", last_run, n)
    return n


def read_factor_table(store: TableStore) -> DataFrame:
    return store.read("etf_factors").select(*KEY, *FACTOR_COLUMNS)


def refresh_score_table(spark: SparkSession, fund_bars: DataFrame, store: TableStore) -> int:
    """Apply the landing runs not yet applied to the stored ``etf_score_robust``; returns rows merged.

    ICs look one row ahead, so they are computed from the row before the first touched
    day of each instrument and merged into the stored ``etf_score_inputs`` (factors and
    ICs).  Scores are cross-sectional: every day on which an input changed is scored
    again, over all its instruments.  Only months that hold a changed row are rewritten.

    The scores are stored before their inputs and the run is recorded last, so a
    refresh that stops in between finds the same days again.
    """
    since, last_run = _pending_since(fund_bars, store, "etf_score_robust")
    if last_run is None:
        return 0
    since = materialize(since, "touched_since")
    bars = _with_warm_up(clean_fund_bars(fund_bars), since, FACTOR_CLOSES + IC_ROWS)
    fresh = _touched(rolling_ic(factor_table(bars), FACTOR_COLUMNS, window=IC_ROWS), since, rows_before=1)
    inputs = _merged_months(store, "etf_score_inputs", fresh)
    days = inputs.where("_changed").select("trade_date").distinct()
    scores = robust_scores(daily_scores(inputs.join(days, "trade_date", "left_semi"), FACTOR_COLUMNS))
    n = _store_changes(store, "etf_score_robust", _merged_months(store, "etf_score_robust", scores))
    _store_changes(store, "etf_score_inputs", inputs)
    _record_run(spark, store, "etf_score_robust", last_run, n)
    return n


def read_score_table(store: TableStore) -> DataFrame:
    return store.read("etf_score_robust").select(*ROBUST_SCHEMA.fieldNames())


def etf_scoring_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point: run the scoring chain into a new store and return the robust scores."""
    return run_scoring(spark, folder, TableStore(spark, fresh_dir(spark, "etf_scoring")))


def run_watermark_load(
    spark: SparkSession,
    candidates: DataFrame,
    store: TableStore,
    table: str,
    as_of,
    years: int = 3,
    through_batch: int | None = None,
) -> int:
    """Apply the landing runs not yet applied to a stored table; returns rows appended.

    ``candidates`` are valid rows of listed codes with ``batch_no`` and
    ``arrival_id`` (see :func:`panelrank.plans.loads.landing_candidates`).  The
    table keeps a progress table ``<table>_progress`` with the last run applied,
    so a restart resumes at the next run.  Pending runs are applied together, in
    order, seeded with the stored table's watermark; rerunning a finished run adds
    nothing because its rows are never dated after the watermark.
    """
    progress_name = f"{table}_progress"
    done = 0
    if store.exists(progress_name):
        done = store.read(progress_name).agg(F.max("batch_no")).first()[0] or 0
    pending = candidates.where(F.col("batch_no") > F.lit(done))
    if through_batch is not None:
        pending = pending.where(F.col("batch_no") <= F.lit(through_batch))
    last_run = pending.agg(F.max("batch_no")).first()[0]
    if last_run is None:
        return 0
    seed = store.read(table).agg(F.max("trade_date")).first()[0] if store.exists(table) else None
    added = materialize(replay_runs(pending, as_of, years, seed_watermark=seed).drop("arrival_id"), f"{table}_new_rows")
    n = added.count()
    progress = spark.createDataFrame([(int(last_run), int(n))], "batch_no long, rows_added long")
    written = {progress_name: [*store.folders(progress_name), store.write_version(progress_name, progress)]}
    if n:
        written[table] = [*store.folders(table), store.write_version(table, added)]
    store.publish(written)
    return n


def load_market_bars(spark: SparkSession, landed_folder: str, store: TableStore, as_of=AS_OF, through_batch: int | None = None) -> DataFrame:
    """The daily load: apply the pending landing runs to the stored ETF and index bars.

    ``dailyetf`` and ``dailysw`` each keep their own watermark and progress (see
    :func:`run_watermark_load`), so a restart resumes at the next run and a rerun adds
    nothing.  Returns, for every run so far, what it added and what came too late:
    ``source``, then the columns of :func:`panelrank.operators.loads.landing_report`.
    """
    landed = LandedTables(spark, landed_folder)
    codes = load_universe(landed.industry_etf, landed.industry_list)
    reports = []
    for source, table, feed, columns in (
        ("fund", "dailyetf", landed.fund_bars, FUND_BAR_COLUMNS),
        ("index", "dailysw", landed.index_bars, INDEX_BAR_COLUMNS),
    ):
        if through_batch is not None:
            feed = feed.where(F.col("batch_no") <= through_batch)
        candidates = landing_candidates(feed, codes.where(F.col("kind") == source), columns)
        run_watermark_load(spark, candidates, store, table, as_of)
        stored = store.read(table) if store.exists(table) else candidates.drop("arrival_id").limit(0)
        report = landing_report(feed.select("batch_no").distinct(), candidates, stored, as_of)
        reports.append(report.select(F.lit(source).alias("source"), "*"))
    return reports[0].unionByName(reports[1])


def daily_market_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landing runs into new ETF and index tables and return the report per run."""
    return load_market_bars(spark, folder, TableStore(spark, fresh_dir(spark, "market_load")))


def sync_stock_table(
    spark: SparkSession, feed: DataFrame, mapping: DataFrame, store: TableStore, as_of=AS_OF, table: str = "stock_daily"
) -> DataFrame:
    """Bring the stored stock bars in line with a vendor feed; returns all bars with their ``status``.

    ``mapping`` (ts_code, etf_code) lists the stocks to keep.  Of feed rows that repeat a key
    the latest arrival counts.  Days that earlier loads missed are filled, and corrections
    applied, column by column (see :func:`panelrank.operators.loads.merged_bars`).

    The stored table may keep its dates as text, in either layout; it is written back in
    its own column types, text dates as ``yyyyMMdd``.  Rows of both sides whose date names
    no day go to ``<table>_quarantine``.  Both tables become current together, and only if
    something changed, so a rerun changes nothing.
    """
    stored = store.read(table)
    dated = valid_dated(feed).where(F.col("trade_date") <= as_of_date(as_of)).join(mapping.select("ts_code", "etf_code"), "ts_code")
    values = [finite_or_null(c).alias(c) for c in STOCK_BAR_COLUMNS]
    latest = first_by(dated.select(*KEY, "arrival_id", *values, "etf_code"), KEY, [-F.col("arrival_id")], [*STOCK_BAR_COLUMNS, "etf_code"])
    merged = materialize(merged_bars(clean_stock_daily(stored), latest, STOCK_BAR_COLUMNS), f"{table}_merged")

    rows = [
        invalid_dated(side).select(F.lit(source).alias("source"), "ts_code", F.col("trade_date").cast("string").alias("trade_date"), *STOCK_BAR_COLUMNS)
        for source, side in (("stored", stored), ("landed", feed))
    ]
    quarantine, invalid = f"{table}_quarantine", rows[0].unionByName(rows[1]).distinct()
    if store.exists(quarantine):
        invalid = invalid.subtract(store.read(quarantine).select(*invalid.columns))
    written = {}
    if not invalid.isEmpty():
        written[quarantine] = [*store.folders(quarantine), store.write_version(quarantine, invalid)]
    if not merged.where("status <> 'kept'").isEmpty() or merged.count() != stored.count():
        kinds = dict(stored.dtypes)
        day = F.date_format("trade_date", "yyyyMMdd") if kinds["trade_date"] == "string" else F.col("trade_date")
        bars = merged.withColumn("trade_date", day).select(*[F.col(c).cast(kinds.get(c, kind)).alias(c) for c, kind in merged.drop("status").dtypes])
        written[table] = [store.write_version(table, bars)]
    if written:
        store.publish(written)
    return merged


def stock_table_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the stored stock table with the landed feed, in a new store that starts from its present files."""
    landed = LandedTables(spark, folder)
    store = TableStore(spark, fresh_dir(spark, "stock_sync"))
    store.publish({"stock_daily": [landed.path("stock_daily")]})
    mapping = member_etf_map(landed.industry_members, landed.industry_etf).withColumnRenamed("con_code", "ts_code")
    return sync_stock_table(spark, landed.stock_feed, mapping, store).select(*KEY, *STOCK_BAR_COLUMNS, "etf_code", "status")


def append_new_stock_rows(spark: SparkSession, batch: DataFrame, store: TableStore, table: str = "stock_daily") -> int:
    """Append a batch of stock bars, skipping keys the stored table already has.

    The stored table may keep its dates as text, in either layout; new rows are
    written in its own column types, text dates as ``yyyyMMdd``.  The batch is
    materialised before the append, so the count does not re-read the table it just
    grew; a rerun after success or after a stop adds nothing.
    """
    fresh = batch
    if store.exists(table):
        stored = store.read(table)
        fresh = new_rows(batch, stored.withColumn("trade_date", parse_trade_date("trade_date")))
        if dict(stored.dtypes)["trade_date"] == "string":
            fresh = fresh.withColumn("trade_date", F.date_format("trade_date", "yyyyMMdd"))
        fresh = fresh.select(*[F.col(c).cast(kind).alias(c) for c, kind in stored.dtypes])
    fresh = materialize(fresh, f"{table}_new_rows")
    n = fresh.count()
    if n:
        store.append(table, fresh)
    return n


def run_daily_loads(spark: SparkSession, landed_folder: str, store: TableStore, as_of="2026-06-30") -> dict[str, bool]:
    """The daily load housekeeping, each written to the store.

    * ``bar_quarantine``: failing landed rows of the three bar feeds, with reasons;
    * ``stock_daily_quarantine``: stored stock rows whose date names no day;
    * ``dailyetf`` / ``dailysw``: three-year snapshots of the listed ETFs and
      indices, overwritten only when the snapshot is not empty;
    * ``etf_loss_ratio``: the constituent loss ratio per ETF and day;
    * ``industry_member_list``: exported as CSV with a header and a byte-order mark.

    Returns, per snapshot, whether it was written.
    """
    landed = LandedTables(spark, landed_folder)
    store.replace("bar_quarantine", bar_quarantine(landed.fund_bars, landed.index_bars, landed.stock_feed))
    codes = load_universe(landed.industry_etf, landed.industry_list)
    funds = snapshot_load(clean_fund_bars(landed.fund_bars), codes.where(F.col("kind") == "fund"), as_of)
    indices = snapshot_load(clean_index_bars(landed.index_bars), codes.where(F.col("kind") == "index"), as_of)
    written = {
        "dailyetf": store.replace("dailyetf", funds.select(*KEY, *FUND_BAR_COLUMNS), skip_if_empty=True),
        "dailysw": store.replace("dailysw", indices.select(*KEY, *INDEX_BAR_COLUMNS), skip_if_empty=True),
    }
    store.replace("stock_daily_quarantine", invalid_dated(landed.stock_daily))
    store.replace("etf_loss_ratio", loss_ratio(clean_stock_daily(landed.stock_daily)))
    store.export_csv("industry_member_list", industry_member_list(landed.industry_members, landed.industry_list))
    return written
