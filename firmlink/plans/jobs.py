"""End-to-end jobs and the queries that write: files, snapshots, the registry and the model.

Jobs write under a fresh folder of the session's checkpoint directory (a
shared folder on a cluster), so each run replaces only what it made itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.model import profit as M
from firmlink.model.backtest import backtest, company_months
from firmlink.operators import daily as D
from firmlink.operators import harmonize as H
from firmlink.operators import registry as R
from firmlink.operators.lasting import LastingRegistry
from firmlink.operators.linkage import link
from firmlink.operators.ordering import dense_positions
from firmlink.plans.linking import feeds, harmonized, harmonized_narrow
from firmlink.session import fresh_dir, materialize
from firmlink.sources import jsonlines as J
from firmlink.sources.landing import FeedTables
from firmlink.sources.tables import FEED_LINES_SCHEMA, SUPPLY_SCHEMA, read_table, supply_feed


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines", FEED_LINES_SCHEMA)


# JSON-lines cleaning ---------------------------------------------------------


def json_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, non-blank body lines of each delivered file, trimmed."""
    return J.clean_lines(feed_lines(spark, tables_dir))


def json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank body lines that are not valid JSON."""
    return J.rejected_lines(feed_lines(spark, tables_dir))


def json_clean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept, rejected and blank body lines per delivered file."""
    return J.clean_counts(feed_lines(spark, tables_dir))


def clean_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean delivered files: write kept lines as JSON-lines per input file, rejects and counts as tables.

    Every output is written in overwrite mode, so a rerun replaces it. The
    checked lines are written once, so validation runs a single time.
    """
    checked = materialize(J.checked_lines(lines), "checked-lines")
    kept = checked.where(F.col("ok")).select("file_name", "line_no", "line")
    rejects = checked.where(~F.col("ok")).select("file_name", "line_no", "line", "error")
    paths = {
        "clean": f"{out_dir}/clean",
        "rejects": f"{out_dir}/rejects",
        "counts": f"{out_dir}/counts",
        "kept_table": f"{out_dir}/kept",
    }
    J.write_clean_files(kept, lines.select("file_name").distinct(), paths["clean"])
    kept.write.mode("overwrite").parquet(paths["kept_table"])
    rejects.write.mode("overwrite").parquet(paths["rejects"])
    J.count_checked(lines, checked).write.mode("overwrite").parquet(paths["counts"])
    return paths


def json_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh folder and return the kept lines as written."""
    out = fresh_dir(spark, "json-cleaning")
    paths = clean_files(spark, feed_lines(spark, tables_dir), out)
    return spark.read.parquet(paths["kept_table"])


def json_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that each delivered file really carries."""
    return J.field_types(J.clean_lines(feed_lines(spark, tables_dir)))


def supply_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned supply lines as typed supply records."""
    return J.supply_records(J.clean_lines(feed_lines(spark, tables_dir)))


def financial_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned financial lines as typed financial records."""
    return J.financial_records(J.clean_lines(feed_lines(spark, tables_dir)))


def json_lines_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the supply feed as JSON lines twice to one folder and read it back typed."""
    out = fresh_dir(spark, "json-lines")
    sup = supply_feed(spark, tables_dir)
    J.write_json_lines(sup, out)
    J.write_json_lines(sup, out)
    return J.read_json_lines(spark, out, SUPPLY_SCHEMA)


def _with_file_order(records: DataFrame) -> DataFrame:
    """Add rec_pos: the dense rank of (file_name, line_no), chunked per file."""
    return dense_positions(records, ["file_name", "line_no"], out_col="rec_pos", chunk_keys=[F.col("file_name")])


def raw_feeds_to_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From delivered files to the harmonized registry: clean, scan typed, link, harmonize, write."""
    out = fresh_dir(spark, "raw-feeds")
    paths = clean_files(spark, feed_lines(spark, tables_dir), out)
    kept = spark.read.parquet(paths["kept_table"])
    sup = _with_file_order(J.supply_records(kept))
    fin = _with_file_order(J.financial_records(kept))
    registry = H.harmonize(sup, fin, link(sup, fin))
    registry.write.mode("overwrite").parquet(f"{out}/registry")
    return spark.read.parquet(f"{out}/registry")


def loaded_batch(tables: FeedTables) -> DataFrame:
    """The harmonized batch of the loaded feed tables, as the registry job takes it; records count in order of file and line."""
    sup, fin = _with_file_order(tables.supply()), _with_file_order(tables.financial())
    return H.harmonize(sup, fin, link(sup, fin))


# Snapshots and the registry --------------------------------------------------


def parquet_snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the narrow registry twice to one folder (overwrite) and read it back."""
    out = fresh_dir(spark, "snapshot")
    narrow = harmonized_narrow(spark, tables_dir)
    narrow.write.mode("overwrite").parquet(out)
    narrow.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.registry_select(read_table(spark, tables_dir, "registry_snapshot"))


def _started_registry(spark: SparkSession, tables_dir: str) -> LastingRegistry:
    """A registry under a fresh folder that starts as the stored snapshot."""
    root = fresh_dir(spark, "registry")
    registry = LastingRegistry(spark, root, f"{root}/runs")
    registry.create_if_absent(_snapshot(spark, tables_dir))
    return registry


def registry_create_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the registry if absent (here it exists, started from the snapshot), then scan it."""
    registry = _started_registry(spark, tables_dir)
    registry.create_if_absent()
    return registry.table()


def registry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the harmonized batch into the registry by corporate_id."""
    registry = _started_registry(spark, tables_dir)
    registry.upsert(harmonized(spark, tables_dir), "batch")
    return registry.table()


def registry_upsert_stable_key(spark: SparkSession, tables_dir: str, key: Column | None = None) -> DataFrame:
    """Upsert the harmonized batch into the registry on a stable company key, by default that of name and address.

    The merged registry and the quarantine are written to a fresh folder and read back as one table: quarantined
    companies have a ``reason`` and keep their batch id.
    """
    out = fresh_dir(spark, "registry-stable")
    key = R.company_key(F.col("corporate_name"), F.col("address")) if key is None else key
    merged, quarantine = R.upsert_on_stable_key(read_table(spark, tables_dir, "registry_snapshot"), harmonized(spark, tables_dir), key)
    merged.write.parquet(f"{out}/registry")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/registry").unionByName(spark.read.parquet(f"{out}/quarantine"), allowMissingColumns=True)


def registry_upsert_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an upsert of the harmonized batch would do to each registry id."""
    return R.upsert_diff(read_table(spark, tables_dir, "registry_snapshot"), harmonized(spark, tables_dir))


def registry_change_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after applying every accepted change batch in batch order; refused batches are quarantined."""
    registry = _started_registry(spark, tables_dir)
    registry.apply_batches(read_table(spark, tables_dir, "registry_changes"), "batch_id")
    return registry.table()


def registry_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each registry company, so that the registry can be read as of any change batch."""
    return R.versions(_snapshot(spark, tables_dir), read_table(spark, tables_dir, "registry_changes"))


def refresh_daily(registry: LastingRegistry, supply: DataFrame, financial: DataFrame) -> None:
    """Link, harmonize and upsert the deliveries of each batch day that the registry hasn't had, in day order."""
    registry.apply_batches(materialize(D.daily_batches(supply, financial), "daily-batches"), D.DAY)


def daily_registry_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after each batch day's deliveries were linked, harmonized and upserted in day order."""
    registry = _started_registry(spark, tables_dir)
    refresh_daily(registry, *feeds(spark, tables_dir))
    return registry.table()


def run_monthly(registry: LastingRegistry, supply: DataFrame, financial: DataFrame, models: str) -> None:
    """One run of the registry job for each calendar month of the feeds that the registry hasn't had, in order.

    A run upserts the month's harmonized companies and trains the profit model on the whole registry. Registry, model and the
    run's history row become valid together, so after a stop the next call goes on with the first unfinished month.
    """
    month = F.trunc(D.DAY, "month").cast("date")
    supply, financial = supply.withColumn("run_month", month), financial.withColumn("run_month", month)
    months = supply.select("run_month").union(financial.select("run_month")).distinct().orderBy("run_month").collect()
    pending = [m[0] for m in months if not registry.has_run(f"month={m[0]}")]
    if not pending:
        return
    due = F.col("run_month").isin(pending)
    batches = D.daily_batches(supply.where(due), financial.where(due), period="run_month")
    batches = materialize(batches, "monthly-batches")
    for m in pending:
        run_registry_job(registry, batches.where(F.col("run_month") == F.lit(m)), models, f"month={m}")


def registry_monthly_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the registry month by month with the full registry job, and return the history of its runs."""
    registry = _started_registry(spark, tables_dir)
    run_monthly(registry, *feeds(spark, tables_dir), f"{registry.root}/models")
    figures = ["batch_rows", "replaced", "inserted", "registry_rows", "positives", "negatives", "auc"]
    month = F.split_part("run", F.lit("="), F.lit(2)).cast("date").alias("run_month")
    return registry.runs().where(F.col("run").startswith("month=")).select(month, *figures)


# The profit model ------------------------------------------------------------


def profit_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = _snapshot(spark, tables_dir)
    return reg.select("corporate_id", M.profit_label(F.col("profit")).alias("high_profit"))


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fill_missing(_snapshot(spark, tables_dir))


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.feature_table(_snapshot(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.train_test_split(M.feature_table(_snapshot(spark, tables_dir))).select("corporate_id", "split")


def _fitted(spark: SparkSession, tables_dir: str):
    split = M.train_test_split(M.feature_table(_snapshot(spark, tables_dir)))
    model = M.fit(split.where(F.col("split") == "train"))
    return model, split


def model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the fitted model, which is saved and checked to score the same when loaded again."""
    run = M.train(_snapshot(spark, tables_dir), fresh_dir(spark, "model"))
    return M.coefficients(run.model, spark)


def model_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, split = _fitted(spark, tables_dir)
    test = split.where(F.col("split") == "test")
    return M.score(model, test).select("corporate_id", "high_profit", "probability", "prediction")


def model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, split = _fitted(spark, tables_dir)
    return M.auc_table(M.score(model, split.where(F.col("split") == "test")))


def model_run_record(spark: SparkSession, tables_dir: str, models: str | None = None, runs: str | None = None) -> DataFrame:
    """Train, save the model under ``models``, append the run's row to the table ``runs`` and return that table.

    Both default to a fresh folder; callers who name a run table keep all its earlier runs.
    """
    folder = fresh_dir(spark, "runs")
    runs = runs or f"{folder}/runs"
    M.record(M.train(_snapshot(spark, tables_dir), models or folder), spark, runs)
    return spark.read.schema(M.RUN_SCHEMA).parquet(runs)


def model_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every registry company with a saved (and reloaded) profit model."""
    model, _ = _fitted(spark, tables_dir)
    uri = f"{fresh_dir(spark, 'model')}/{M.MODEL_NAME}"
    model.write().overwrite().save(uri)
    loaded = M.load_model(uri)
    return M.score(loaded, M.feature_table(_snapshot(spark, tables_dir))).select(
        "corporate_id", "probability", "prediction"
    )


def batch_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and evaluate on the freshly harmonized batch instead of the stored registry."""
    batch = harmonized_narrow(spark, tables_dir)
    split = M.train_test_split(M.feature_table(batch))
    model = M.fit(split.where(F.col("split") == "train"))
    return M.auc_table(M.score(model, split.where(F.col("split") == "test")))


def profit_model_backtest(spark: SparkSession, tables_dir: str, models: str | None = None, runs: str | None = None) -> DataFrame:
    """For each month, how well a profit model of all earlier months' companies tells that month's apart.

    Models and run table go to a fresh folder unless the caller names them.
    """
    folder = fresh_dir(spark, "backtest")
    sup, fin = feeds(spark, tables_dir)
    linkage = link(sup, fin)
    registry = H.harmonize(sup, fin, linkage)
    return backtest(registry, company_months(sup, fin, linkage), models or f"{folder}/models", runs or f"{folder}/runs")


# Jobs --------------------------------------------------------------------------


def run_registry_job(registry: LastingRegistry, batch: DataFrame, models: str, run: str) -> None:
    """Upsert a harmonized batch, read the whole registry back, train the profit model on it and record the run.

    Nothing is valid before all is done. A run that is in the registry's history is not repeated.
    """
    if registry.has_run(run):
        return
    staged = registry.stage(batch)
    trained = M.train(staged.table, models)
    high = M.profit_label(F.col("profit")) == 1
    labels = staged.table.agg(F.count_if(high).alias("positives"), F.count_if(~high).alias("negatives")).first()
    registry.commit(staged, run, **(trained.facts | labels.asDict()))


def registry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, link, harmonize, upsert into the registry, read it back and train on all of it."""
    registry = _started_registry(spark, tables_dir)
    run_registry_job(registry, harmonized(spark, tables_dir), f"{registry.root}/models", "batch")
    return registry.table()


def run_snapshot_job(supply: DataFrame, financial: DataFrame, destination: str, models: str) -> DataFrame:
    """Link and harmonize the feeds, replace the Parquet snapshot at ``destination``, train on it and show its first rows.

    The feeds may lack address, revenue or profit; an absent column counts as NULL.
    """
    spark = supply.sparkSession
    H.narrow(H.harmonize(supply, financial, link(supply, financial))).write.mode("overwrite").parquet(destination)
    snapshot = spark.read.parquet(destination)
    M.record(M.train(snapshot, models), spark, f"{models}/runs")
    snapshot.orderBy("corporate_id").limit(20).show(truncate=False)
    return snapshot


def snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, link, harmonize narrow, overwrite a Parquet snapshot, train on the batch, preview."""
    out = fresh_dir(spark, "snapshot-job")
    return run_snapshot_job(*feeds(spark, tables_dir), f"{out}/snapshot", f"{out}/model")


# Reference SQL (DuckDB, tables as views under their names) for the queries it can state.
PROFIT_LABEL_SQL = """
SELECT corporate_id,
       CAST(CASE WHEN profit > 500000 AND NOT isnan(profit) THEN 1 ELSE 0 END AS INTEGER) AS high_profit
FROM registry_snapshot
"""

FILL_MISSING_SQL = """
SELECT corporate_id,
       CASE WHEN revenue IS NULL OR isnan(revenue) THEN 0.0 ELSE revenue END AS revenue,
       CASE WHEN profit IS NULL OR isnan(profit) THEN 0.0 ELSE profit END AS profit,
       CAST(coalesce(supplier_count, 0) AS INTEGER) AS supplier_count
FROM registry_snapshot
"""

FEATURE_VECTOR_SQL = """
SELECT corporate_id,
       CAST(CASE WHEN profit > 500000 AND NOT isnan(profit) THEN 1 ELSE 0 END AS INTEGER) AS high_profit,
       CAST(CASE WHEN revenue IS NULL OR isnan(revenue) THEN 0.0 ELSE revenue END AS DOUBLE) AS f_revenue,
       CAST(coalesce(supplier_count, 0) AS DOUBLE) AS f_supplier_count
FROM registry_snapshot
"""

REGISTRY_CHANGE_REPLAY_SQL = """
WITH refused AS (
  SELECT DISTINCT batch_id FROM registry_changes GROUP BY batch_id, corporate_id HAVING count(*) > 1
),
latest AS (
  SELECT * FROM registry_changes
  WHERE batch_id NOT IN (SELECT batch_id FROM refused)
  QUALIFY row_number() OVER (PARTITION BY corporate_id ORDER BY batch_id DESC) = 1
)
SELECT corporate_id, corporate_name, address, activity_places, CAST(supplier_count AS INTEGER) AS supplier_count,
       revenue, profit, main_customers
FROM latest
UNION ALL
SELECT corporate_id, corporate_name, address, activity_places, CAST(supplier_count AS INTEGER) AS supplier_count,
       revenue, profit, main_customers
FROM registry_snapshot WHERE corporate_id NOT IN (SELECT corporate_id FROM latest)
"""
