"""Jobs whose result SQL cannot state simply, against direct Python computations."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparkrelay.plans import state_jobs, vector_jobs


def _ops(folder):
    return sorted(pq.read_table(os.path.join(folder, "state_ops.parquet")).to_pylist(),
                  key=lambda r: (r["key"], r["issued_at"], r["op_id"]))


def fold_state(ops):
    st = {}

    def live(e, t):
        return e is not None and (e["exp"] is None or t < e["exp"])

    for r in ops:
        k, t, exp = r["key"], r["issued_at"], r["expires_at"]
        e, new = st.get(k), {"v": r["value"], "exp": exp, "id": r["op_id"]}
        expired = exp is not None and exp <= t
        if r["op"] == "delete":
            st.pop(k, None)
        elif r["op"] == "set":
            st.pop(k, None) if expired else st.__setitem__(k, new)
        elif r["op"] == "set_if_absent" or (r["op"] == "compare_and_set" and r["expected_value"] is None):
            if not live(e, t) and not expired:
                st[k] = new
        elif r["op"] == "compare_and_set":
            if live(e, t) and e["v"] == r["expected_value"] and e["exp"] == r["expected_expires_at"]:
                st.pop(k, None) if expired else st.__setitem__(k, new)
    now = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)
    return sorted((k, e["v"], e["id"]) for k, e in st.items() if e["exp"] is None or now < e["exp"])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_state_fold(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    got = sorted((r.key, r.value, r.last_op_id) for r in state_jobs.state_apply(spark, folder).collect())
    assert got == fold_state(_ops(folder))


def vector_expectations(folder):
    rows = sorted(pq.read_table(os.path.join(folder, "vectors.parquet")).to_pylist(), key=lambda r: r["vec_id"])
    use = []
    for r in rows:
        v = None if r["embedding"] is None else np.asarray(r["embedding"], dtype=np.float64)
        if v is not None and len(v) == 32 and np.linalg.norm(v) > 0:
            use.append((r, v / np.linalg.norm(v)))
    sims = np.stack([u for _, u in use]) @ np.stack([u for _, u in use]).T
    exists, dedup, kept = [], [], []
    for j, (r, _) in enumerate(use):
        def ok(i):
            return sims[i, j] >= 0.92 and (use[i][0]["expires_at"] is None or use[i][0]["expires_at"] > r["seen_at"])
        exists.append((r["vec_id"], any(ok(i) for i in range(j))))
        m = [use[i][0]["vec_id"] for i in kept if ok(i)]
        dedup.append((r["vec_id"], not m, min(m) if m else None))
        if not m:
            kept.append(j)
    marks, ttl = {}, []
    for r in sorted(rows, key=lambda r: (r["item_key"], r["seen_at"], r["vec_id"])):
        m = marks.get(r["item_key"])
        passed = m is None or not r["seen_at"] < m + pd.Timedelta(seconds=3600)
        if passed:
            marks[r["item_key"]] = r["seen_at"]
        ttl.append((r["vec_id"], passed))
    return sorted(exists), sorted(dedup), sorted(ttl)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_vector_dedup(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    exists, dedup, ttl = vector_expectations(folder)
    assert sorted((r.vec_id, r.exists) for r in vector_jobs.semantic_exists(spark, folder).collect()) == exists
    assert sorted((r.vec_id, r.kept, r.matched_vec_id) for r in vector_jobs.semantic_dedup(spark, folder).collect()) == dedup
    assert sorted((r.vec_id, r.passed) for r in vector_jobs.dedup_ttl(spark, folder).collect()) == ttl
