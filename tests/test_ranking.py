import numpy as np

from brasa.operators.forecast import fit_sarima
from brasa.plans import changes


def test_order_search_ignores_scale_and_finds_the_week():
    rng = np.random.default_rng(2)
    noise = rng.normal(size=300)
    assert fit_sarima(noise)[0][1] == fit_sarima(noise * 1000)[0][1]
    weekly = 10 * np.sin(np.arange(300) * 2 * np.pi / 7 + 1) ** 3 + np.cumsum(rng.normal(size=300)) * 0.05 + noise
    assert sum(fit_sarima(weekly)[0][1][2:]) > 0


def test_valid_addresses_survive_contact_changes(spark):
    made_up = [(1, " Ana@Mail.example "), (2, "sin correo"), (3, None), (4, "b@c.test"), (5, "sin_correo@registro.pe")]
    patrons = spark.createDataFrame(made_up, "customer_id long, email string")
    assert {r.customer_id: r.email for r in changes.contact_fix_commands(patrons).collect()} == {1: "ana@mail.example", 2: None, 5: None}
