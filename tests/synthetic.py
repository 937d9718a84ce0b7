"""Small training sets with a planted taxi-time signal (made up for tests)."""

from __future__ import annotations

import datetime as dt

import numpy as np

from apronflow.operators.training import TRAINING_COLUMNS, CATEGORICAL, NUMERIC


def planted_training(spark, n: int = 240, seed: int = 1, horizons=(0, 30)):
    rng = np.random.default_rng(seed)
    gates = ["A01", "B02", "C03", "D04"]
    gate_effect = {"A01": 0.0, "B02": 120.0, "C03": 240.0, "D04": 60.0}
    rows = []
    t0 = dt.datetime(2024, 3, 1)
    for h in horizons:
        for i in range(n):
            gate = gates[i % 4]
            n_dep = int(rng.integers(0, 10))
            temp = int(rng.integers(3, 30))
            y = int(300 + 40 * n_dep + gate_effect[gate] + rng.normal(0, 30))
            row = {c: None for c in TRAINING_COLUMNS}
            row.update({
                "flt_sep_id": f"F{i:04d}", "horizon": h, "t_predict": t0 + dt.timedelta(minutes=37 * i),
                "dtype": "TRAIN" if i < 0.7 * n else ("VALIDATE" if i < 0.85 * n else "TEST"),
                "t_taxi": y,
            })
            for c in NUMERIC:
                row[c] = int(rng.integers(0, 50))
            row["n_dep"] = n_dep
            row["temp"] = temp
            row["n_civil"] = None if i % 17 == 0 else int(rng.integers(0, 3))   # some NULLs
            for c in CATEGORICAL:
                row[c] = str(rng.integers(0, 3))
            row["depgnr"] = gate
            row["trwy"] = "27"
            row["trwy_ext"] = "27"
            row["wtc"] = "M"
            row["local_doy"] = str(60 + i % 30)
            row["local_mod"] = str((37 * i) % 1440)
            rows.append(row)
    schema = ", ".join(
        f"{c} {'string' if c in CATEGORICAL or c in ('flt_sep_id', 'dtype') else 'timestamp' if c == 't_predict' else 'int' if c in ('horizon', 't_taxi') else 'bigint'}"
        for c in TRAINING_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in TRAINING_COLUMNS) for r in rows], schema)
