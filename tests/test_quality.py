import pytest

from lakeward.plans import quality as q
from lakeward.plans import quality_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (q.column_completeness, sql.COLUMN_COMPLETENESS_SQL),
    (q.data_type_distribution, sql.DATA_TYPE_DISTRIBUTION_SQL),
    (q.numeric_summary, sql.NUMERIC_SUMMARY_SQL),
    (q.value_histograms, sql.VALUE_HISTOGRAMS_SQL),
    (q.column_distinctness, sql.COLUMN_DISTINCTNESS_SQL),
    (q.predicate_compliance, sql.PREDICATE_COMPLIANCE_SQL),
    (q.suggest_constraints, sql.SUGGEST_CONSTRAINTS_SQL),
    (q.suggest_complete, sql.SUGGEST_COMPLETE_SQL),
    (q.suggest_retain_completeness, sql.SUGGEST_RETAIN_COMPLETENESS_SQL),
    (q.suggest_retain_type, sql.SUGGEST_RETAIN_TYPE_SQL),
    (q.suggest_categorical_range, sql.SUGGEST_CATEGORICAL_RANGE_SQL),
    (q.suggest_fractional_categorical_range, sql.SUGGEST_FRACTIONAL_CATEGORICAL_RANGE_SQL),
    (q.suggest_non_negative, sql.SUGGEST_NON_NEGATIVE_SQL),
    (q.verify_constraints, sql.VERIFY_CONSTRAINTS_SQL),
    (q.verify_new_partitions, sql.VERIFY_NEW_PARTITIONS_SQL),
    (q.analyze_metrics, sql.ANALYZE_METRICS_SQL),
    (q.quality_run_with_stored_checks, sql.QUALITY_RUN_WITH_STORED_CHECKS_SQL),
    (q.suggestion_catalog, sql.SUGGESTION_CATALOG_SQL),
    (q.profile_drift, sql.PROFILE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_matches_sql(spark, data_dir, folder, job, query):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), query)
