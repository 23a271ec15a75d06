import numpy as np
import pytest
from bazaar.plans import reviews as RV
from tests.conftest import data_dir, duck


ROWS_SQL = """
WITH ar AS (SELECT DISTINCT upper(user_id) AS user_id, age, gender, country, city, signup_date, income_level,
                   preferred_category, loyalty_tier FROM user_info),
acc AS (SELECT user_id, max(age) AS age, max(loyalty_tier) AS tier FROM ar GROUP BY 1 HAVING count(*) = 1)
SELECT r.rating::DOUBLE,
       coalesce(upper(substr(trim(a.tier, ' '), 1, 1)) || lower(substr(trim(a.tier, ' '), 2)), 'unknown'),
       CASE WHEN a.age IS NULL THEN 'unknown' WHEN a.age < 18 THEN 'under 18' WHEN a.age <= 24 THEN '18-24'
            WHEN a.age <= 34 THEN '25-34' WHEN a.age <= 44 THEN '35-44' WHEN a.age <= 54 THEN '45-54'
            WHEN a.age <= 64 THEN '55-64' ELSE '65+' END
FROM review_info r JOIN acc a ON a.user_id = upper(r.user_id) WHERE r.rating BETWEEN 1 AND 5
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_driver_model_matches_row_level_least_squares(spark, folder):
    src = data_dir(folder)
    got = {r.term: (r.rows, r.coefficient) for r in RV.rating_driver_model_job(spark, src).collect()}
    rows = duck(src).execute(ROWS_SQL).fetchall()
    tiers = sorted({t for _, t, _ in rows if t != "Bronze"})
    bands = sorted({b for _, _, b in rows if b != "25-34"})
    terms = ["intercept"] + [f"tier={t}" for t in tiers] + [f"age_band={b}" for b in bands]
    x = np.array([[1.0] + [float(t == v) for v in tiers] + [float(b == v) for v in bands] for _, t, b in rows])
    y = np.array([r for r, _, _ in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert sorted(got) == sorted(terms)
    for i, term in enumerate(terms):
        assert got[term][0] == int(x[:, i].sum())
        assert got[term][1] == pytest.approx(beta[i], rel=1e-6, abs=1e-9)


def test_rating_driver_model_refuses_a_collinear_design():
    # Every review is from a Gold account, so the Gold column duplicates the intercept.
    cells = [("Gold", "25-34", 3, 12.0), ("Gold", "35-44", 2, 8.0)]
    with pytest.raises(ValueError):
        RV.fit_rating_driver_model(cells)
