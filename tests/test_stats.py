import math

import pytest
from brasa.plans import stats as P
from tests.oracle import assert_same

CASES = [
    (P.anova_oneway, P.ANOVA_ONEWAY_STATISTICS_SQL),
    (P.ttest_vs_global, P.TTEST_VS_GLOBAL_STATISTICS_SQL),
    (P.ttest_cash_digital, P.TTEST_CASH_DIGITAL_STATISTICS_SQL),
    (P.chisq_uniform_weekday, P.CHISQ_UNIFORM_WEEKDAY_STATISTICS_SQL),
    (P.chisq_payment_weekday, P.CHISQ_PAYMENT_WEEKDAY_STATISTICS_SQL),
    (P.correlation_price_units, P.CORRELATION_PRICE_UNITS_STATISTICS_SQL),
    (P.correlation_staff_load_ticket, P.CORRELATION_STAFF_LOAD_TICKET_STATISTICS_SQL),
    (P.linear_trend_spend, P.LINEAR_TREND_SPEND_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistics_match_sql(spark, root_mid, plan, sql):
    df = plan(spark, root_mid)
    if "p" in df.columns:
        df = df.drop("p")
    assert_same(df, sql, root_mid, rel=1e-6)


def test_pattern_verdicts_cover_all_patterns(spark, root_mid):
    rows = P.pattern_verdicts(spark, root_mid).collect()
    assert {r.pattern for r in rows} == {"weekday", "payment", "customers", "staff", "products", "supplies"}
    assert len(rows) == 21 and all(r.passed in (True, False) for r in rows)
