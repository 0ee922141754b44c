"""Look-back deployment statistics against the plain deployment statistics."""

import math

from sondeqc.plans import outputs as o


def test_lookback_deployment_stats_extend_own_statistics(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    s = o.stages(spark, folder)
    key = ["submission_id", "logger_id", "parameter"]
    own = {tuple(r[k] for k in key): r for r in s.deployments.collect()}
    back = {tuple(r[k] for k in key): r for r in s.lookback_deployments.collect()}
    assert set(back) == set(own)
    with_history = {tuple(r[k] for k in key) for r in s._related_of_sufficient.select(*key).collect()}
    assert with_history, "the tables hold stations visited by several submissions"
    for k, b in back.items():
        a = own[k]
        # every valid own reading lies between the first and last graded reading
        assert b["valid_count"] >= a["valid_count"]
        if k not in with_history:
            assert b["valid_count"] == a["valid_count"]
            for c in ("mean", "min", "max", "p05", "p50", "p95", "geo_mean"):
                if a[c] is None:
                    assert b[c] is None
                else:
                    assert math.isclose(b[c], a[c], rel_tol=1e-9, abs_tol=1e-9)
