"""Data quality checks for source feeds: volumes, key conflicts, referential integrity, lateness and drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    percentile_approx,
    posexplode,
    regexp_replace,
    sqrt,
    substring_index,
    transform,
    when,
)

from dimkit.functions.dates import month_label
from dimkit.functions.documents import split_csv_line, extract_json_keys, unquote
from dimkit.functions.parsing import parse_amount, parse_sale_date, sale_values
from dimkit.functions.text import fold_id, fold_name, is_blank, concat_matching_names
from dimkit.model import BROKERS, DIM_PROPERTY, FEEDS, LISTINGS, TRANSACTIONS, Feed
from dimkit.operators.curation import (
    filter_keyed_records,
    get_latest_per_delivery,
    get_latest_records,
    trimmed,
)
from dimkit.operators.dedupe import get_earliest_per_key
from dimkit.operators.joins import join_on_id, lookup_join
from dimkit.operators.projection import with_computed_columns
from dimkit.operators.validation import count_validation_failures
from dimkit.sources.dataset import Dataset
from dimkit.sources.storage import (
    materialize,
    replace_parquet,
    scratch_folder,
    create_small_dataframe,
)


def feed_load_audit(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Reconcile row counts and count new keys for each feed delivery.

    Each row is counted as a null key, a duplicate or a kept row, so the counts explain any difference between
    the source and the curated data. The audit table is written to ``output_path``, which defaults to a scratch
    directory.
    """
    dataset = Dataset(spark, data_dir)
    key_dfs = [
        trimmed(dataset.records(feed), feed).select(
            lit(feed.name), feed.key, "load_date"
        )
        for feed in FEEDS
    ]
    audit = (
        reduce(DataFrame.union, key_dfs)
        .toDF("feed", "key", "load_date")
        .groupBy("feed", "key", "load_date")
        .agg(count("*").alias("copies"))
        .withColumn(
            "first_delivery", F.min("load_date").over(Window.partitionBy("key", "feed"))
        )
        .groupBy("feed", "load_date")
        .agg(
            F.sum("copies").alias("rows_in"),
            F.expr("sum(if(key IS NULL, copies, 0))").alias("null_key_rows"),
            F.expr("sum(if(key IS NULL, 0, copies - 1))").alias("duplicate_rows"),
            count("key").alias("rows_kept"),
            F.expr("count_if(key IS NOT NULL AND load_date = first_delivery)").alias(
                "new_keys"
            ),
        )
    )
    return replace_parquet(audit, output_path or scratch_folder(spark, "load_audit"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each business column of the archived feeds.

    Reports null, blank, padded and exact distinct counts, plus the maximum length. Use it to find columns that need
    trimming or null handling and to size downstream columns. Rows are not deduplicated.
    """
    dataset = Dataset(spark, data_dir)
    feed_fields = [(feed, field) for feed in FEEDS for field in feed.fields]

    def unpivot_feed(feed: Feed) -> DataFrame:
        stack_args = ", ".join(
            f"{feed_fields.index((feed, field))}, {field.name}" for field in feed.fields
        )
        return dataset.records(feed).selectExpr(
            f"stack({len(feed.fields)}, {stack_args}) AS (number, value)"
        )

    count_exprs = {
        "row_count": "sum(copies)",
        "null_count": "sum(copies) FILTER (WHERE value IS NULL)",
        "blank_count": "sum(copies) FILTER (WHERE trim(value) = '')",
        "padded_count": "sum(copies) FILTER (WHERE trim(value) NOT IN ('', value))",
        "distinct_count": "count(value)",
    }
    profile = (
        reduce(DataFrame.union, map(unpivot_feed, FEEDS))
        .groupBy("number", "value")
        .agg(count("*").alias("copies"))
        .groupBy("number")
        .agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
            F.max(length("value")).alias("max_length"),
        )
    )
    column_lookup = create_small_dataframe(
        spark,
        [
            (i, feed.archive_table, field.archived)
            for i, (feed, field) in enumerate(feed_fields)
        ],
        {"number": "int", "table_name": "string", "column_name": "string"},
    )
    return (
        column_lookup.join(broadcast(profile), "number", "left")
        .drop("number")
        .fillna(0, list(count_exprs))
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed files with and without each declared or observed field, per feed.

    Reading with a declared schema silently ignores new and renamed fields. This report lists them with the time
    they were first seen. Field names are compared in lowercase.
    """
    body = col("body")
    header = regexp_replace(substring_index(body, "\n", 1), r"\A\uFEFF|\r\z", "")
    field_names = when(_has_file_format("json"), extract_json_keys(body)).when(
        _has_file_format("csv") & (header != ""),
        transform(split_csv_line(header), unquote),
    )
    exploded_fields = posexplode(array_distinct(transform(field_names, lower)))
    observed_fields = (
        Dataset(spark, data_dir)
        .landed_files()
        .select("feed", "landed_at", exploded_fields.alias("place", "field_name"))
        .withColumn("declared", lit(False))
    )
    declared_fields = create_small_dataframe(
        spark,
        [
            (feed.name, field.delivered.lower(), True)
            for feed in FEEDS
            for field in feed.fields
        ],
        {"feed": "string", "field_name": "string", "declared": "boolean"},
    )
    field_stats = materialize(
        observed_fields.unionByName(declared_fields, allowMissingColumns=True)
        .groupBy("feed", "field_name")
        .agg(
            bool_or("declared").alias("declared"),
            count("place").alias("files_with"),
            count_if(col("place") == 0).alias("files_led"),
            F.min("landed_at").alias("first_seen"),
        ),
        "fields",
    )
    # Each file with fields has exactly one at position 0. Only the three declared feeds have any fields.
    file_counts = field_stats.groupBy("feed").agg(F.sum("files_led").alias("files"))
    return field_stats.join(broadcast(file_counts), "feed").selectExpr(
        "feed",
        "field_name",
        "declared",
        "files_with",
        "files - files_with AS files_without",
        "first_seen",
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids with conflicting records, where deduplication determines which values are loaded.

    Ids with only exact duplicates are excluded. A few variants of an id usually indicate corrections. Many indicate
    that the source uses it as a placeholder, so deduplication drops real sales.
    """
    archived_names = {field.name: field.archived for field in TRANSACTIONS.fields}
    value_columns = ["property_id", "sale_date", "sale_price", "tax_amount"]
    records = filter_keyed_records(
        Dataset(spark, data_dir).records(TRANSACTIONS), TRANSACTIONS
    )
    # Most ids have a single record. Find the duplicated ids first so only their rows enter the wide shuffles below.
    flagged_ids = records.groupBy("transaction_id").agg(
        F.expr("min(row_id) < max(row_id)").alias("recurs")
    )
    duplicate_ids = materialize(
        flagged_ids.filter("recurs").drop("recurs"), "recurring"
    )
    variants = (
        lookup_join(
            records, duplicate_ids, "transaction_id", "left_semi", spread_by="row_id"
        )
        .groupBy("transaction_id", *value_columns)
        .agg(
            count_distinct("row_id").alias("records"),
            F.min("load_date").alias("first"),
            F.max("load_date").alias("last"),
        )
    )
    conflict_conditions = {
        archived_names[name]: F.expr(
            f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in value_columns
    }
    return (
        variants.groupBy("transaction_id")
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("variant_count"),
            concat_matching_names(conflict_conditions).alias("conflicting_columns"),
            F.min("first").alias("first_load"),
            F.max("last").alias("last_load"),
        )
        .filter("variant_count > 1")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in curated records and suggest matches that differ only in padding or case.

    Sales must reference a delivered property, and listings a delivered broker. ``referring_rows`` is the number of
    lookups that will fail for each missing id.
    """
    dataset = Dataset(spark, data_dir)

    def find_orphans(relation: str, child_feed: Feed, parent_feed: Feed) -> DataFrame:
        parent_ids = (
            filter_keyed_records(dataset.records(parent_feed), parent_feed)
            .select(col(parent_feed.key).alias("id"))
            .distinct()
        )
        suggested_ids = parent_ids.groupBy(fold_id("id").alias("folded")).agg(
            F.min("id").alias("likely_id")
        )
        return (
            get_latest_records(dataset.records(child_feed), child_feed)
            .groupBy(col(parent_feed.key).alias("id"))
            .agg(count("*").alias("referring_rows"))
            .dropna(subset="id")
            .join(parent_ids, "id", "left_anti")
            .join(suggested_ids, fold_id("id") == col("folded"), "left")
            .select(
                lit(relation).alias("relation"),
                col("id").alias("missing_id"),
                "referring_rows",
                "likely_id",
            )
        )

    return find_orphans("sale_property", TRANSACTIONS, LISTINGS).union(
        find_orphans("listing_broker", LISTINGS, BROKERS)
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling in the listings and stored property versions to its most frequent variant.

    Reports match cities exactly, so they treat spellings that differ in case or whitespace as separate cities.
    """
    dataset = Dataset(spark, data_dir)
    cities = (
        dataset.records(LISTINGS)
        .select("city")
        .union(dataset.versions(DIM_PROPERTY).select("city"))
    )
    city_counts = (
        cities.filter(~is_blank("city"))
        .groupBy("city")
        .agg(count("*").alias("row_count"))
    )
    spellings = materialize(
        city_counts.withColumn("folded", fold_name("city")), "spellings"
    )
    most_frequent = get_earliest_per_key(
        spellings, ["folded"], [desc("row_count"), "city"]
    )
    canonical_spellings = most_frequent.selectExpr("folded", "city AS standard_city")
    return join_on_id(spellings, canonical_spellings, "folded").select(
        "city", "standard_city", "row_count"
    )


def double_booked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that duplicate the property, date and price of a sale with a lower transaction id.

    Curation deduplicates by id only, so these sales would be double-counted in every total. Prices are compared
    numerically, and each duplicate references the original sale in its group.
    """
    match_columns = ["property_id", "sale_date", "sale_price"]
    latest_records = get_latest_records(
        Dataset(spark, data_dir).records(TRANSACTIONS), TRANSACTIONS
    )
    sales = (
        with_computed_columns(latest_records, sale_values("sale_date", "sale_price"))
        .select("transaction_id", *match_columns)
        .filter("property_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price > 0")
    )
    duplicate_groups = (
        sales.groupBy(*match_columns)
        .agg(
            F.min("transaction_id").alias("original_id"), count("*").alias("group_size")
        )
        .filter("group_size > 1")
    )
    duplicates = join_on_id(
        sales,
        duplicate_groups,
        match_columns,
        "inner",
        col("transaction_id") != col("original_id"),
    )
    return duplicates.select(
        "transaction_id", "original_id", *match_columns, "group_size"
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and redelivered sales and measure their arrival lag in days, per delivery and sale month.

    Shows which published months are made stale by late-arriving data and how long the grace period should be.
    Records without a parseable sale date are excluded.
    """
    is_first = col("load_date") == F.min("load_date").over(
        Window.partitionBy("transaction_id")
    )
    lag_days = datediff("load_date", "sold_on")
    return (
        get_latest_per_delivery(
            Dataset(spark, data_dir).records(TRANSACTIONS), TRANSACTIONS
        )
        .select(
            "load_date",
            is_first.alias("is_first"),
            parse_sale_date("sale_date").alias("sold_on"),
        )
        .dropna(subset="sold_on")
        .groupBy("load_date", month_label("sold_on").alias("sale_month"))
        .agg(
            count_if("is_first").alias("first_arrivals"),
            count_if(~col("is_first")).alias("repeats"),
            avg(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def delivery_fault_rates(
    spark: SparkSession, data_dir: str, z_threshold: float = 4
) -> DataFrame:
    """Compare each validation rule's failure rate in each transaction delivery with its rate in earlier deliveries.

    Run this before a load. ``alarm`` flags a rate more than ``z_threshold`` standard errors above the earlier rate,
    which suggests an upstream change rather than normal variation. Rows are not deduplicated.
    """
    # Each window partition has only one row per delivery.
    prior_window = (
        Window.partitionBy("fault")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    failures = col("faulty_records")
    total = col("records")
    prior_failures = F.sum(failures).over(prior_window)
    prior_total = F.sum(total).over(prior_window)
    rate = failures / total
    prior_rate = prior_failures / prior_total
    pooled_rate = (failures + prior_failures) / (total + prior_total)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / total + 1 / prior_total)
    )
    return count_validation_failures(
        Dataset(spark, data_dir).records(TRANSACTIONS), by="load_date"
    ).select(
        "load_date",
        "fault",
        total,
        failures,
        rate.alias("rate"),
        prior_rate.alias("earlier_rate"),
        (rate - prior_rate > standard_error * z_threshold)
        .eqNullSafe(True)
        .alias("alarm"),
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 5000
) -> DataFrame:
    """Estimate price quantiles per delivery, with a relative rank error of ``1 / accuracy``, to detect drift.

    An upstream change of units shifts all four quantiles at once. All rows with a parseable price are included.
    """
    quantiles = {
        "price_p05": 0.05,
        "price_p50": 0.5,
        "price_p95": 0.95,
        "price_p99": 0.99,
    }
    estimates = percentile_approx("price", list(quantiles.values()), accuracy)
    return (
        Dataset(spark, data_dir)
        .records(TRANSACTIONS)
        .select("load_date", parse_amount("sale_price").alias("price"))
        .groupBy("load_date")
        .agg(
            count("price").alias("price_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
        .filter("price_count > 0")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find skewed join keys that make up at least ``min_share`` of a column's non-null values.

    Typical examples are property developments and house accounts. A fixed-size frequent-items sketch selects
    candidates and a second scan counts only those, so the long tail of rare keys is never shuffled.
    """
    dataset = Dataset(spark, data_dir)

    def count_candidate_keys(feed: Feed, column: str) -> DataFrame:
        values = dataset.records(feed).select(col(column).alias("value")).dropna()
        sketch = values.freqItems(["value"], min_share / 2)
        candidates = sketch.select(explode("value_freqItems").alias("key_value"))
        # Non-candidate keys are grouped under null so they still count toward the column total.
        counts = (
            values.join(broadcast(candidates), col("value") == col("key_value"), "left")
            .groupBy("key_value")
            .agg(count("*").alias("estimated_rows"))
        )
        archived_name = next(
            field.archived for field in feed.fields if field.name == column
        )
        return counts.select(lit(archived_name).alias("key_column"), "*")

    join_columns = [
        (TRANSACTIONS, "transaction_id"),
        (TRANSACTIONS, "property_id"),
        (LISTINGS, "broker_id"),
    ]
    counts = reduce(
        DataFrame.union,
        (count_candidate_keys(feed, column) for feed, column in join_columns),
    )
    min_rows = col("total_rows") * lit(f"{min_share:.12f}").cast("decimal(13, 12)")
    return counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy("key_column"))
    ).filter(isnotnull("key_value") & (col("estimated_rows") >= min_rows))


def _has_file_format(file_format: str) -> Column:
    return col("feed").isin(
        [feed.name for feed in FEEDS if feed.file_format == file_format]
    )
