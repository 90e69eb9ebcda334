import pytest

from brasa.plans import cleaning as P
from tests.oracle import assert_same

CASES = [
    (P.parse_payment_amounts, P.PARSE_PAYMENT_AMOUNTS_SQL),
    (P.repair_purchase_numbers, P.REPAIR_PURCHASE_NUMBERS_SQL),
    (P.detect_column_types, P.DETECT_COLUMN_TYPES_SQL),
    (P.impute_group_median, P.IMPUTE_GROUP_MEDIAN_SQL),
    (P.flag_outliers_iqr, P.FLAG_OUTLIERS_IQR_SQL),
    (P.winsorize_iqr, P.WINSORIZE_IQR_SQL),
    (P.zscore_by_group, P.ZSCORE_BY_GROUP_SQL),
    (P.scaling_dictionary, P.SCALING_DICTIONARY_SQL),
    (P.null_report, P.NULL_REPORT_SQL),
    (P.categorize_products, P.CATEGORIZE_PRODUCTS_SQL),
    (P.unpivot_purchase_lines, P.UNPIVOT_PURCHASE_LINES_SQL),
    (P.unpivot_recipes, P.UNPIVOT_RECIPES_SQL),
    (P.extract_units, P.EXTRACT_UNITS_SQL),
    (P.describe_tables, P.DESCRIBE_TABLES_SQL),
    (P.search_patrons, P.SEARCH_PATRONS_SQL),
    (P.patron_by_email, P.PATRON_BY_EMAIL_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, root_mid, plan, sql):
    assert_same(plan(spark, root_mid), sql, root_mid)
