"""Jobs around the saved model: feature state, scoring, segmented clients and reports.

Every job takes ``(spark, data_dir)`` plus optional parameters and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import cleaning, features, history, naming, recommendations, reports
from estatelens.operators.features import FeatureState
from estatelens.operators.segmentation import SCORE_COLUMNS, segment_clients
from estatelens.plans.cleaning_jobs import MASTER_CTES
from estatelens.plans.cleaning_jobs import MASTER_TABLE_SQL as MASTER_TABLE_SQL_REF
from estatelens.plans import sqltext as q
from estatelens.session import data_tag, work_dir
from estatelens.sources.state import VersionedState
from estatelens.sources.tables import CLIENT_COLUMNS, Catalog

# Segment used by the single-segment reports when none is given.
DEFAULT_SEGMENT = "Global Investors"


def segmented(spark: SparkSession, data_dir: str, extra_columns: bool = False, until_year: int | None = None) -> DataFrame:
    """Master rows with the saved model's cluster, segment and distance (internal).

    Unless asked for, columns that no job uses, such as long notes, are dropped
    before the first row per client is chosen. With ``until_year`` only listing lines
    received in or before that year count.
    """
    cat = Catalog(spark, data_dir)
    clients, lines = cat.buyer_records(), cat.property_listings()
    if until_year is not None:
        lines = lines.where(F.year("received_at") <= until_year)
    pre, medians = cleaning.master_parts(clients if extra_columns else clients.select(*CLIENT_COLUMNS), lines)
    return segment_clients(
        pre, cat.feature_scalers(), cat.feature_vocab(), cat.cluster_centroids(), medians=medians
    )


def segmented_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master row with its saved-model cluster and segment: the input of the reports."""
    return segmented(spark, data_dir, extra_columns=True).drop("distance")


def assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved centroid, its segment and the distance, for every client."""
    return segmented(spark, data_dir).select(*SCORE_COLUMNS)


def fit_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling statistics and sorted category vocabularies fitted on the master table."""
    cat = Catalog(spark, data_dir)
    return features.fit_feature_state(cleaning.build_master(cat.buyer_records(), cat.property_listings()))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering feature vector of every master row, with state fitted on those rows."""
    cat = Catalog(spark, data_dir)
    master = cleaning.build_master(cat.buyer_records(), cat.property_listings())
    state = FeatureState.from_state_table(features.fit_feature_state(master).persist())
    return features.with_features(master, state).select("row_order", "client_id", "features")


def inertia_saved_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared distances to the saved centroids, per cluster and overall."""
    squared = F.col("distance") * F.col("distance")
    clusters = segmented(spark, data_dir).groupBy("cluster").agg(F.count("*").alias("buyers"), F.sum(squared).alias("inertia"))
    # The added row keeps the overall figures when there are no clients.
    nobody = spark.range(1).select(F.lit(None).cast("int"), F.lit(0).cast("long"), F.lit(0.0))
    totals = clusters.union(nobody).rollup("cluster").agg(
        F.sum("buyers").alias("buyers"), F.sum("inertia").alias("inertia"), F.grouping_id().alias("overall")
    )
    return totals.where("cluster is not null or overall = 1").drop("overall")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of the master table that the saved vocabulary lacks, with row counts."""
    cat = Catalog(spark, data_dir)
    master = cleaning.build_master(cat.buyer_records(), cat.property_listings())
    pairs = master.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in features.ONEHOT_COLUMNS
                ],
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.coalesce(F.col(c), F.lit(features.MISSING_LABEL)).alias("value"),
                    )
                    for c in features.LABEL_COLUMNS
                ],
            )
        ).alias("p")
    ).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))
    vocab = cat.feature_vocab().select(
        F.col("column_name").alias("v_column"), F.col("value").alias("v_value")
    ).distinct()
    cond = (F.col("column_name") == F.col("v_column")) & F.col("value").eqNullSafe(F.col("v_value"))
    return counts.join(vocab, cond, "left_anti")


def segment_unit_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and unit category: purchases, buyers, share of the segment's purchases and mean price."""
    sold = cleaning.clean_sold_listings(Catalog(spark, data_dir).property_listings())
    clients = segmented(spark, data_dir).select("client_id", "segment_name")
    return reports.unit_preferences(clients, sold)


def recommend_listings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` available listings that fit each client best: its segment's favourite category, near its own price level."""
    listings = Catalog(spark, data_dir).property_listings()
    clients = segmented(spark, data_dir).select("row_order", "client_id", "segment_name", "avg_sale_price").persist()
    preferences = reports.unit_preferences(clients.select("client_id", "segment_name"), cleaning.clean_sold_listings(listings))
    return recommendations.recommend(clients, preferences, recommendations.available_offers(listings), n)


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's segment of every client through the years, as periods of validity.

    The history is a stored table. If it ends in an earlier year, the missing years are
    added one by one; otherwise all years until the one before the latest are written
    first, then the latest is added like any new year.
    """
    cat = Catalog(spark, data_dir)
    clients, lines = cat.buyer_records().select(*CLIENT_COLUMNS), cat.property_listings()
    first, last = lines.agg(F.min(F.year("received_at")), F.max(F.year("received_at"))).first()
    if last is None:
        return spark.createDataFrame([], "row_order bigint, client_id string, valid_from int, valid_to int, segment_name string")
    model = cat.feature_scalers(), cat.feature_vocab(), cat.cluster_centroids()
    state = VersionedState(spark, work_dir(spark, f"segment-history/{data_tag(data_dir)}"))
    stored = state.meta().get("last")
    if stored is None or stored >= last:
        stored = max(first, last - 1)
        scored = history.yearly_segments(clients, lines, (first, stored), *model)
        state.commit({"periods": history.periods(scored)}, {"last": stored})
    for year in range(stored + 1, last + 1):
        scored = history.yearly_segments(clients, lines, (year, year), *model)
        state.commit({"periods": history.with_next_year(state.read("periods"), scored)}, {"last": year})
    return state.read("periods")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of every scaled feature now and when the saved model was fitted."""
    cat = Catalog(spark, data_dir)
    master = cleaning.build_master(cat.buyer_records().select(*CLIENT_COLUMNS), cat.property_listings())
    return features.drift(master, cat.feature_scalers())


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved-model cluster: the measures segment naming uses."""
    return reports.cluster_profiles(segmented(spark, data_dir))


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business segment names for the saved-model clusters, by the ordered greedy rules."""
    return naming.name_segments(spark, reports.cluster_profiles(segmented(spark, data_dir)))


# ---- reports over the segmented table ------------------------------------------------


def _kept(spark, data_dir, country=None, region=None, acquisition_purpose=None, client_type=None):
    return reports.apply_filters(
        segmented(spark, data_dir), country, region, acquisition_purpose, client_type
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment profile with rounded means and the most common labels."""
    return reports.segment_summary(segmented(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Buyers per segment for the filters, with each segment's share."""
    return reports.segment_distribution(_kept(spark, data_dir, **filters))


def segment_comparison(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Mean investment ($K), satisfaction and loan rate (%) per segment, in long form."""
    return reports.segment_comparison(_kept(spark, data_dir, **filters))


def overview_kpis(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Matching clients and segments for the filters."""
    return reports.overview_kpis(_kept(spark, data_dir, **filters))


def investor_behaviour(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Investment, properties, investor and loan rates and satisfaction per segment."""
    return reports.investor_behaviour(_kept(spark, data_dir, **filters))


def purpose_mix(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Buyers per segment and acquisition purpose."""
    return reports.purpose_mix(_kept(spark, data_dir, **filters))


def top_regions(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_TOP_N, **filters) -> DataFrame:
    """The n regions with most buyers."""
    return reports.top_regions(_kept(spark, data_dir, **filters), n)


def region_segment_counts(
    spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_TOP_N, **filters
) -> DataFrame:
    """Buyers per region and segment within the top regions, with shares."""
    return reports.region_segment_counts(_kept(spark, data_dir, **filters), n)


def country_segment_counts(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Buyers per country and segment."""
    return reports.country_segment_counts(_kept(spark, data_dir, **filters))


def region_summary(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_TOP_N, **filters) -> DataFrame:
    """Top regions with total buyers, leading segment and its share."""
    return reports.region_summary(_kept(spark, data_dir, **filters), n)


def segment_drilldown(
    spark: SparkSession, data_dir: str, segment: str = DEFAULT_SEGMENT, **filters
) -> DataFrame:
    """One chosen segment's profile under the filters."""
    kept = reports.in_segment(_kept(spark, data_dir, **filters), segment)
    return reports.segment_drilldown(kept, segment)


def segment_drilldown_text(
    spark: SparkSession, data_dir: str, segment: str = DEFAULT_SEGMENT, **filters
) -> DataFrame:
    """The drill-down figures of one segment as display text."""
    return reports.segment_drilldown_text(segment_drilldown(spark, data_dir, segment, **filters))


def referral_breakdown(
    spark: SparkSession, data_dir: str, segment: str = DEFAULT_SEGMENT, **filters
) -> DataFrame:
    """Buyers per referral channel within one segment, with shares."""
    kept = reports.in_segment(_kept(spark, data_dir, **filters), segment)
    return reports.breakdown(kept, "referral_channel")


def financing_breakdown(
    spark: SparkSession, data_dir: str, segment: str = DEFAULT_SEGMENT, **filters
) -> DataFrame:
    """Buyers per loan answer within one segment, with shares."""
    kept = reports.in_segment(_kept(spark, data_dir, **filters), segment)
    return reports.breakdown(kept, "loan_applied", drop_null=True)


def filter_domains(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Filter choices over all rows and the segments left after filtering."""
    return reports.filter_domains(segmented(spark, data_dir), **filters)


def segment_detail_preview(
    spark: SparkSession, data_dir: str, segment: str = DEFAULT_SEGMENT, **filters
) -> DataFrame:
    """The first 50 clients in export order of one segment, nine detail columns."""
    kept = reports.in_segment(_kept(spark, data_dir, **filters), segment)
    return reports.segment_detail_preview(kept)


# ---- reference SQL (DuckDB) -----------------------------------------------------------


def _onehot_sql(col: str) -> str:
    return (
        f"(SELECT list(CASE WHEN v.value IS NOT DISTINCT FROM m.{col} THEN 1.0 ELSE 0.0 END ORDER BY v.code) "
        f"FROM (SELECT DISTINCT column_name, value, code FROM feature_vocab) v WHERE v.column_name = '{col}')"
    )


def _label_sql(col: str) -> str:
    return (
        f"CAST(coalesce((SELECT min(v.code) FROM feature_vocab v WHERE v.column_name = '{col}' "
        f"AND v.value = coalesce(m.{col}, 'nan')), -1) AS DOUBLE)"
    )


def _scaled_sql(col: str, pos: int) -> str:
    mean = f"(SELECT mean FROM feature_scalers WHERE position = {pos})"
    scale = f"(SELECT CASE WHEN scale = 0 THEN 1.0 ELSE scale END FROM feature_scalers WHERE position = {pos})"
    return f"(CAST(m.{col} AS DOUBLE) - {mean}) / {scale}"


SAVED_FEATURES_SQL = (
    "list_concat(["
    + ", ".join(_scaled_sql(c, i) for i, c in enumerate(features.NUMERIC_FEATURES))
    + "], "
    + ", ".join(_onehot_sql(c) for c in features.ONEHOT_COLUMNS)
    + ", ["
    + ", ".join(_label_sql(c) for c in features.LABEL_COLUMNS)
    + "])"
)

SEGMENTED_CTES = f"""{MASTER_CTES},
saved_fills AS (
  SELECT coalesce(max(CASE WHEN feature = 'satisfaction_score' THEN fill_value END), (SELECT score FROM batch_medians)) AS score,
         coalesce(max(CASE WHEN feature = 'age' THEN fill_value END), (SELECT age FROM batch_medians)) AS age
  FROM feature_scalers
),
scoring_rows AS (
  SELECT * REPLACE (coalesce(satisfaction_score, (SELECT score FROM saved_fills)) AS satisfaction_score,
                    coalesce(age, (SELECT age FROM saved_fills)) AS age)
  FROM pre_master
),
scored_features AS (
  SELECT m.row_order, {SAVED_FEATURES_SQL} AS features FROM scoring_rows m
),
assigned AS (
  SELECT f.row_order, c.cluster, c.segment_id, list_distance(f.features, c.centroid) AS distance
  FROM scored_features f, cluster_centroids c
  QUALIFY row_number() OVER (PARTITION BY f.row_order ORDER BY list_distance(f.features, c.centroid), c.cluster) = 1
),
scores AS (
  SELECT m.row_order, m.client_id, a.cluster, a.segment_id,
         CASE a.segment_id WHEN 0 THEN 'Global Investors' WHEN 1 THEN 'First-Time Buyers'
              WHEN 2 THEN 'Corporate Buyers' WHEN 3 THEN 'Luxury Investors' END AS segment_name,
         a.distance
  FROM master m JOIN assigned a USING (row_order)
),
segmented AS (
  SELECT m.*, s.cluster, s.segment_id, s.segment_name FROM master m JOIN scores s USING (row_order)
)"""

ASSIGN_SAVED_SEGMENTS_SQL = f"WITH {SEGMENTED_CTES}\nSELECT * FROM scores"

SEGMENTED_CLIENTS_SQL = f"WITH {SEGMENTED_CTES}\nSELECT * FROM segmented"

INERTIA_SAVED_CENTROIDS_SQL = f"""WITH {SEGMENTED_CTES}
SELECT cluster, count(*) AS buyers, sum(distance * distance) AS inertia FROM scores GROUP BY ROLLUP (cluster)"""

SEGMENT_SUMMARY_SQL = f"""WITH {SEGMENTED_CTES},
tops AS (
  SELECT segment_id, col, value FROM (
    SELECT segment_id, col, value, row_number() OVER (PARTITION BY segment_id, col ORDER BY count(*) DESC, value) AS rn
    FROM (SELECT segment_id, 'country' AS col, country AS value FROM segmented
          UNION ALL SELECT segment_id, 'region', region FROM segmented
          UNION ALL SELECT segment_id, 'referral', referral_channel FROM segmented)
    WHERE value IS NOT NULL GROUP BY segment_id, col, value) WHERE rn = 1
)
SELECT segment_id, segment_name, count(client_id) AS buyers,
       {q.rint('avg(age)', 2)} AS avg_age,
       {q.rint('avg(is_investor) * 100', 1)} AS pct_investment,
       {q.rint('avg(loan_applied_flag) * 100', 1)} AS pct_loan,
       {q.rint('avg(satisfaction_score)', 2)} AS avg_satisfaction,
       {q.rint('avg(total_investment)', 2)} AS avg_investment,
       {q.rint('avg(num_properties)', 2)} AS avg_properties,
       (SELECT value FROM tops t WHERE t.segment_id = s.segment_id AND col = 'country') AS top_country,
       (SELECT value FROM tops t WHERE t.segment_id = s.segment_id AND col = 'region') AS top_region,
       (SELECT value FROM tops t WHERE t.segment_id = s.segment_id AND col = 'referral') AS top_referral
FROM segmented s GROUP BY segment_id, segment_name"""

SEGMENT_DISTRIBUTION_SQL = f"""WITH {SEGMENTED_CTES}
SELECT segment_name, count(*) AS buyers, count(*) * 100.0 / (SELECT count(*) FROM segmented) AS share_pct
FROM segmented GROUP BY segment_name ORDER BY buyers DESC, segment_name"""

SEGMENT_COMPARISON_SQL = f"""WITH {SEGMENTED_CTES}
SELECT segment_name, 'Avg Investment ($K)' AS metric, avg(total_investment) / 1000 AS value FROM segmented GROUP BY segment_name
UNION ALL SELECT segment_name, 'Avg Satisfaction', avg(satisfaction_score) FROM segmented GROUP BY segment_name
UNION ALL SELECT segment_name, 'Loan Rate (%)', avg(loan_applied_flag) * 100 FROM segmented GROUP BY segment_name"""

OVERVIEW_KPIS_SQL = f"""WITH {SEGMENTED_CTES}
SELECT count(*) AS clients, count(DISTINCT segment_name) AS segments FROM segmented"""

INVESTOR_BEHAVIOUR_SQL = f"""WITH {SEGMENTED_CTES}
SELECT segment_name, avg(total_investment) AS avg_investment, avg(num_properties) AS avg_properties,
       avg(is_investor) * 100 AS investment_rate, avg(loan_applied_flag) * 100 AS loan_rate,
       avg(satisfaction_score) AS avg_satisfaction
FROM segmented GROUP BY segment_name"""

PURPOSE_MIX_SQL = f"""WITH {SEGMENTED_CTES}
SELECT segment_name, acquisition_purpose, count(*) AS buyers FROM segmented
WHERE acquisition_purpose IS NOT NULL GROUP BY segment_name, acquisition_purpose"""

_TOP_REGIONS_CTE = """top AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank, region, count(*) AS buyers
  FROM segmented GROUP BY region ORDER BY buyers DESC, region LIMIT 10
)"""

TOP_REGIONS_SQL = f"WITH {SEGMENTED_CTES},\n{_TOP_REGIONS_CTE}\nSELECT * FROM top"

_REGION_PAIRS_CTE = f"""{_TOP_REGIONS_CTE},
pairs AS (
  SELECT region, segment_name, count(*) AS buyers,
         {q.rint('count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY region)', 1)} AS share_pct
  FROM segmented WHERE region IN (SELECT region FROM top) GROUP BY region, segment_name
)"""

REGION_SEGMENT_COUNTS_SQL = f"WITH {SEGMENTED_CTES},\n{_REGION_PAIRS_CTE}\nSELECT * FROM pairs"

REGION_SUMMARY_SQL = f"""WITH {SEGMENTED_CTES},
{_REGION_PAIRS_CTE},
ranked AS (
  SELECT *, sum(buyers) OVER (PARTITION BY region) AS total_buyers,
         row_number() OVER (PARTITION BY region ORDER BY buyers DESC, segment_name) AS rn
  FROM pairs
)
SELECT region, CAST(total_buyers AS BIGINT) AS total_buyers, segment_name AS leading_segment,
       printf('%.1f', share_pct) || '%' AS leading_share_pct
FROM ranked WHERE rn = 1 ORDER BY total_buyers DESC, region"""

COUNTRY_SEGMENT_COUNTS_SQL = f"""WITH {SEGMENTED_CTES}
SELECT country, segment_name, count(*) AS buyers FROM segmented GROUP BY country, segment_name"""

_IN_SEGMENT = f"(SELECT * FROM segmented WHERE segment_name = '{DEFAULT_SEGMENT}')"


def _mode_sql(col: str) -> str:
    return (
        f"coalesce((SELECT {col} FROM {_IN_SEGMENT} WHERE {col} IS NOT NULL "
        f"GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1), 'N/A')"
    )


SEGMENT_DRILLDOWN_SQL = f"""WITH {SEGMENTED_CTES}
SELECT '{DEFAULT_SEGMENT}' AS segment_name, count(*) AS buyers, avg(age) AS avg_age,
       avg(total_investment) AS avg_investment, avg(satisfaction_score) AS avg_satisfaction,
       avg(is_investor) * 100 AS pct_investment, avg(loan_applied_flag) * 100 AS pct_loan,
       {_mode_sql('country')} AS top_country, {_mode_sql('region')} AS top_region,
       {_mode_sql('referral_channel')} AS top_referral
FROM {_IN_SEGMENT} s"""

REFERRAL_BREAKDOWN_SQL = f"""WITH {SEGMENTED_CTES}
SELECT referral_channel, count(*) AS buyers, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM {_IN_SEGMENT} s GROUP BY referral_channel ORDER BY buyers DESC, referral_channel"""

FINANCING_BREAKDOWN_SQL = f"""WITH {SEGMENTED_CTES}
SELECT loan_applied, count(*) AS buyers, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM {_IN_SEGMENT} s WHERE loan_applied IS NOT NULL GROUP BY loan_applied ORDER BY buyers DESC, loan_applied"""

FILTER_DOMAINS_SQL = f"""WITH {SEGMENTED_CTES},
vals AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'country' AS column_name, country AS value FROM segmented
    UNION ALL SELECT 'region', region FROM segmented
    UNION ALL SELECT 'acquisition_purpose', acquisition_purpose FROM segmented
    UNION ALL SELECT 'client_type', client_type FROM segmented
    UNION ALL SELECT 'segment_name', segment_name FROM segmented) WHERE value IS NOT NULL
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position FROM vals"""

SEGMENT_DETAIL_PREVIEW_SQL = f"""WITH {SEGMENTED_CTES}
SELECT row_order, client_id, client_type, country, region, acquisition_purpose, total_investment,
       num_properties, satisfaction_score, loan_applied
FROM {_IN_SEGMENT} s ORDER BY row_order LIMIT 50"""

SEGMENT_DRILLDOWN_TEXT_SQL = f"""WITH {SEGMENTED_CTES},
d AS (
  SELECT count(*) AS buyers, avg(age) AS avg_age, avg(total_investment) AS avg_investment,
         avg(satisfaction_score) AS avg_satisfaction, avg(is_investor) * 100 AS pct_investment,
         avg(loan_applied_flag) * 100 AS pct_loan
  FROM {_IN_SEGMENT} s
)
SELECT '{DEFAULT_SEGMENT}' AS segment_name, format('{{:,d}}', buyers) AS buyers_text,
       format('{{:,.1f}}', avg_age) AS avg_age_text,
       CASE WHEN avg_investment < 0 THEN '-$' || format('{{:,.0f}}', -avg_investment) ELSE '$' || format('{{:,.0f}}', avg_investment) END AS avg_investment_text,
       format('{{:,.2f}}', avg_satisfaction) AS avg_satisfaction_text,
       format('{{:.1f}}', pct_investment) || '%' AS pct_investment_text,
       format('{{:.1f}}', pct_loan) || '%' AS pct_loan_text
FROM d WHERE buyers > 0"""

CLUSTER_PROFILES_SQL = f"""WITH {SEGMENTED_CTES}
SELECT cluster, count(*) AS buyers, avg(age) AS avg_age, avg(is_investor) AS investment_rate,
       avg(CASE WHEN client_type = 'Company' THEN 1 ELSE 0 END) AS corporate_rate,
       avg(total_investment) AS avg_investment, avg(satisfaction_score) AS avg_satisfaction,
       avg(loan_applied_flag) AS loan_rate, avg(num_properties) AS avg_properties
FROM segmented GROUP BY cluster"""

UNSEEN_CATEGORIES_SQL = f"""WITH {MASTER_CTES},
pairs AS (
  SELECT 'client_type' AS column_name, client_type AS value FROM master
  UNION ALL SELECT 'region', region FROM master
  UNION ALL SELECT 'referral_channel', referral_channel FROM master
  UNION ALL SELECT 'country', country FROM master
  UNION ALL SELECT 'acquisition_purpose', coalesce(acquisition_purpose, 'nan') FROM master
  UNION ALL SELECT 'gender', coalesce(gender, 'nan') FROM master
)
SELECT column_name, value, count(*) AS row_count FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM feature_vocab v WHERE v.column_name = p.column_name AND v.value IS NOT DISTINCT FROM p.value)
GROUP BY column_name, value"""

FIT_FEATURE_STATE_SQL = f"""WITH {MASTER_CTES},
scales AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, 'scale' AS kind, {i} AS code, CAST(NULL AS VARCHAR) AS value, avg({c}) AS mean, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM master" for i, c in enumerate(features.NUMERIC_FEATURES))}
),
onehots AS (
  SELECT column_name, 'onehot' AS kind, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) - 1 AS INTEGER) AS code, value,
         CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS scale
  FROM (SELECT DISTINCT column_name, value FROM (
    {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM master" for c in features.ONEHOT_COLUMNS)}))
),
labels AS (
  SELECT column_name, 'label' AS kind, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, value,
         CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS scale
  FROM (SELECT DISTINCT column_name, value FROM (
    {' UNION ALL '.join(f"SELECT '{c}' AS column_name, coalesce({c}, 'nan') AS value FROM master" for c in features.LABEL_COLUMNS)}))
)
SELECT column_name, kind, CAST(code AS INTEGER) AS code, value, mean, scale FROM scales
UNION ALL SELECT * FROM onehots UNION ALL SELECT * FROM labels"""


def _fitted_onehot_sql(col: str) -> str:
    return (
        f"(SELECT list(CASE WHEN v.value IS NOT DISTINCT FROM m.{col} THEN 1.0 ELSE 0.0 END ORDER BY v.code) "
        f"FROM fitted v WHERE v.kind = 'onehot' AND v.column_name = '{col}')"
    )


def _fitted_label_sql(col: str) -> str:
    return (
        f"CAST(coalesce((SELECT min(v.code) FROM fitted v WHERE v.kind = 'label' AND v.column_name = '{col}' "
        f"AND v.value = coalesce(m.{col}, 'nan')), -1) AS DOUBLE)"
    )


def _fitted_scaled_sql(col: str) -> str:
    return (
        f"(CAST(m.{col} AS DOUBLE) - (SELECT mean FROM fitted WHERE kind = 'scale' AND column_name = '{col}')) "
        f"/ (SELECT scale FROM fitted WHERE kind = 'scale' AND column_name = '{col}')"
    )


PREPARE_FEATURES_SQL = (
    FIT_FEATURE_STATE_SQL.replace("WITH ", "WITH fitted AS (WITH ", 1)
    + ")\nSELECT m.row_order, m.client_id, list_concat(["
    + ", ".join(_fitted_scaled_sql(c) for c in features.NUMERIC_FEATURES)
    + "], "
    + ", ".join(_fitted_onehot_sql(c) for c in features.ONEHOT_COLUMNS)
    + ", ["
    + ", ".join(_fitted_label_sql(c) for c in features.LABEL_COLUMNS)
    + "]) AS features\nFROM ("
    + MASTER_TABLE_SQL_REF
    + ") m"
)

# The naming steps in order: segment id and the test a cluster profile must pass.
_NAMING_STEPS_SQL = (
    (2, "p.corporate_rate > m.mc"),
    (0, "p.investment_rate > m.mi AND p.avg_investment > m.mv"),
    (3, "p.avg_satisfaction >= m.ms AND p.avg_investment >= m.mv"),
    (1, "p.loan_rate > m.ml"),
)


def _naming_step_sql(i: int, test: str) -> str:
    taken = " UNION ALL ".join(f"SELECT cluster FROM step{j}" for j in range(i)) or "SELECT NULL::INTEGER AS cluster WHERE false"
    return (
        f"step{i} AS (SELECT p.cluster FROM profiles p, med m WHERE p.cluster NOT IN ({taken}) "
        f"ORDER BY ({test}) DESC, p.avg_investment DESC, p.cluster LIMIT 1)"
    )


NAME_SEGMENTS_SQL = (
    "WITH profiles AS ("
    + CLUSTER_PROFILES_SQL
    + "),\nmed AS (SELECT median(corporate_rate) AS mc, median(investment_rate) AS mi, median(avg_investment) AS mv, "
    "median(avg_satisfaction) AS ms, median(loan_rate) AS ml FROM profiles),\n"
    + ",\n".join(_naming_step_sql(i, test) for i, (_, test) in enumerate(_NAMING_STEPS_SQL))
    + ",\nnamed AS ("
    + " UNION ALL ".join(f"SELECT cluster, {seg} AS segment_id FROM step{i}" for i, (seg, _) in enumerate(_NAMING_STEPS_SQL))
    + ")\nSELECT p.cluster, CAST(coalesce(n.segment_id, 0) AS INTEGER) AS segment_id, "
    "CASE coalesce(n.segment_id, 0) WHEN 0 THEN 'Global Investors' WHEN 1 THEN 'First-Time Buyers' "
    "WHEN 2 THEN 'Corporate Buyers' WHEN 3 THEN 'Luxury Investors' END AS segment_name\n"
    "FROM profiles p LEFT JOIN named n USING (cluster)"
)

SEGMENT_UNIT_PREFERENCES_SQL = f"""WITH {SEGMENTED_CTES},
purchases AS (
  SELECT s.segment_name, {q.label('l.unit_category')} AS unit_category, s.client_id, {q.money('l.sale_price')} AS price
  FROM property_listings l JOIN segmented s ON {q.tok('l.client_ref')} = s.client_id
  WHERE {q.label('l.listing_status')} = 'Sold' AND {q.tok('l.unit_category')} IS NOT NULL
)
SELECT segment_name, unit_category, count(*) AS purchases, count(DISTINCT client_id) AS buyers,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY segment_name) AS share_pct, avg(price) AS avg_price
FROM purchases GROUP BY segment_name, unit_category"""

RECOMMEND_LISTINGS_SQL = f"""WITH {SEGMENTED_CTES},
lines AS (
  SELECT listing_id, {q.label('listing_status')} AS status, {q.label('unit_category')} AS unit_category, {q.money('sale_price')} AS price
  FROM property_listings WHERE listing_id IS NOT NULL
),
offers AS (
  SELECT listing_id, unit_category, min(price) AS price FROM lines
  WHERE status = 'Available' AND unit_category IS NOT NULL AND price IS NOT NULL
    AND listing_id NOT IN (SELECT listing_id FROM lines WHERE status = 'Sold')
  GROUP BY listing_id, unit_category
),
favourites AS (
  SELECT segment_name, unit_category FROM ({SEGMENT_UNIT_PREFERENCES_SQL})
  QUALIFY row_number() OVER (PARTITION BY segment_name ORDER BY purchases DESC, unit_category) = 1
),
wanting AS (
  SELECT row_order, client_id, unit_category,
         CASE WHEN avg_sale_price > 0 THEN avg_sale_price
              ELSE avg(CASE WHEN avg_sale_price > 0 THEN avg_sale_price END) OVER (PARTITION BY segment_name) END AS target
  FROM segmented JOIN favourites USING (segment_name)
)
SELECT row_order, client_id,
       CAST(row_number() OVER (PARTITION BY row_order ORDER BY abs(price - target), listing_id) AS INT) AS rank,
       listing_id, unit_category, CAST(price AS DOUBLE) AS sale_price
FROM wanting JOIN offers USING (unit_category) WHERE target IS NOT NULL
QUALIFY rank <= 5"""

FEATURE_DRIFT_SQL = f"""WITH {MASTER_CTES},
figures AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, avg({c}) AS current_mean, stddev_pop({c}) AS current_scale FROM master" for c in features.NUMERIC_FEATURES)}
)
SELECT s.feature, s.mean AS saved_mean, s.scale AS saved_scale, f.current_mean, f.current_scale,
       (f.current_mean - s.mean) / CASE WHEN s.scale = 0 THEN 1 ELSE s.scale END AS shift
FROM feature_scalers s LEFT JOIN figures f USING (feature)"""
