import threading

import numpy as np
from brasa.plans import inventory as P


def test_risk_band_follows_probability(spark, root_mid):
    r = P.stockout_risk(spark, root_mid).toPandas()
    assert r.prob_pct.between(0, 100).all()
    high = r[r.band == "alta"]
    assert (high.prob_pct >= 70).all() and (r[r.band == "baja"].prob_pct < 40 + 0.5).all()
    # The direct rule and the forest agree on most rows of this data.
    agree = ((r.prob_pct >= 50).astype(int) == r.rule_label).mean()
    assert agree > 0.8


def test_importances_sum_to_one(spark, root_mid):
    imp = P.feature_importance(spark, root_mid).toPandas()
    assert len(imp) == 9 and abs(imp.importance.sum() - 1) < 1e-6 and list(imp["rank"]) == list(range(1, 10))
