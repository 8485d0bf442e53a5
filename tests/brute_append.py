"""Sequential reference for guarded appends, used to check the Spark job.

It replays batches one by one in submission order on plain Python sets,
which is only feasible on small test tables.
"""

from __future__ import annotations

ALLOWED = {"cdi", "stru", "fts", "rat"}


def replay(batches: list[dict], stored_keys: set, mitigate: bool):
    """Return ({batch_id: (outcome, n_keys, n_stored, n_appended)}, appended rows)."""
    data_cols = [c for c in batches[0] if c not in ("batch_id", "part", "submitted_at")] \
        if batches else []
    by_batch: dict = {}
    for r in batches:
        by_batch.setdefault(r["batch_id"], []).append(r)
    order = sorted(by_batch, key=lambda b: (by_batch[b][0]["submitted_at"], b))
    store = set(stored_keys)
    out, appended = {}, []
    for b in order:
        rows = by_batch[b]
        part = rows[0]["part"]
        distinct = {tuple(r[c] for c in data_cols) for r in rows if r["CERT"] is not None}
        ki = data_cols.index("CALLYMD"), data_cols.index("CERT")
        keys = {}
        for d in distinct:
            keys.setdefault((d[ki[0]], d[ki[1]]), []).append(d)
        n_keys = len(keys)
        n_stored = sum(1 for k in keys if k in store)
        if part is None or part.lower() not in ALLOWED:
            out[b] = ("rejected", n_keys, n_stored, 0)
            continue
        if any(len(v) > 1 for v in keys.values()):
            out[b] = ("conflict", n_keys, n_stored, 0)
            continue
        if n_stored == n_keys:
            out[b] = ("replay", n_keys, n_stored, 0)
            continue
        if n_stored == 0 or mitigate:
            take = [d for d in distinct if (d[ki[0]], d[ki[1]]) not in store]
            for d in take:
                store.add((d[ki[0]], d[ki[1]]))
                appended.append((b,) + d)
            out[b] = ("appended" if n_stored == 0 else "mitigated", n_keys, n_stored, len(take))
            continue
        out[b] = ("conflict", n_keys, n_stored, 0)
    return out, appended
