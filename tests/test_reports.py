"""Reports without an exact reference: approximations within bounds, and the city key."""

from __future__ import annotations

import unicodedata

from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore import jobs
from encore.plans import reports as rp
from tests.compare import duck


def test_approx_daily_customers_within_bounds(spark, sf001):
    got = {r["sales_date"]: (r["orders"], r["customers"])
           for r in jobs.approx_daily_customers(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT CAST(o.order_purchase_timestamp AS DATE) AS d, count(DISTINCT o.order_id) AS orders,
               count(DISTINCT c.customer_unique_id) AS persons
        FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
        WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    close = 0
    for d, orders, persons in exact:
        g_orders, g_persons = got[d]
        assert g_orders == orders and g_persons <= g_orders
        close += abs(g_persons - persons) <= 0.05 * persons
    assert close >= 0.95 * len(exact)


def test_spend_quantiles_rank_error(spark, sf001):
    out = jobs.first_order_spend_quantiles(spark, sf001).orderBy("q").collect()
    values = sorted(r["first_order_total_spend"] for r in jobs.first_order_features(spark, sf001)
                    .where(F.col("first_order_total_spend").isNotNull()).collect())
    n = len(values)
    assert [r["q"] for r in out] == rp.SPEND_QUANTILES
    spends = [r["spend"] for r in out]
    assert spends == sorted(spends)
    for r in out:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["spend"]]
        assert ranks, r
        assert min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1


def test_city_variants_brute_force(spark, sf001):
    got = {r["city_key"]: (r["spellings"], r["accounts"])
           for r in jobs.city_spelling_variants(spark, sf001).collect()}
    cities = [r[0] for r in spark.read.parquet(f"{sf001}/customers.parquet")
              .select("customer_city").collect() if r[0] is not None]
    groups = {}
    for c in cities:
        groups.setdefault(rp.city_key_text(c), []).append(c)
    want = {k: (len(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    assert got == want and len(got) > 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=30))
def test_city_key_ignores_case_accents_and_spacing(text):
    key = rp.city_key_text(text)
    assert rp.city_key_text(text.lower()) == key
    # Upper case maps back only where case folding is one to one (not for 'ß').
    assume(text.upper().lower() == text.lower())
    assert rp.city_key_text(text.upper()) == key
    spaced = "  " + text.replace(" ", " \t ") + "\t"
    assert rp.city_key_text(spaced) == key
    decomposed = unicodedata.normalize("NFD", text)
    assert rp.city_key_text(decomposed) == key
    assert key == key.strip() and "  " not in key


def test_city_key_examples():
    # Made-up spellings of one place.
    for raw in ["São Paulo", "sao paulo", "SAO  PAULO\t", " São Paulo"]:
        assert rp.city_key_text(raw) == "sao paulo"
