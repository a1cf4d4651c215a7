"""The heating-load forecast against a plain version with exact weights."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tabwright.operators import transforms
from tabwright.plans.forecast import fit_forecast, forecast
from tabwright.sources.columns import read_columns, write_columns


def made_up_buildings(count: int = 40) -> np.ndarray:
    rng = np.random.default_rng(4)
    x = rng.uniform(0.5, 1, (count, 8)) * [1, 800, 400, 200, 7, 5, 0.4, 5]
    y = 20 * x[:, 0] + 3 * x[:, 4] + rng.normal(size=count)
    rows = np.column_stack([np.arange(100, 100 + count), x, y, y + 2])
    rows[3, 5], rows[7, 2] = 90.0, 3000.0  # outliers of X5 and X2
    return rows


def least_error(x: np.ndarray, y: np.ndarray) -> float:
    """The smallest sum of absolute errors of a weighted mean: it is reached where three errors or weights are 0."""
    sides = np.vstack([np.column_stack([x, y]), np.column_stack([np.eye(4), np.zeros(4)])])
    picks = np.array(list(combinations(range(len(sides)), 3)))
    a = np.concatenate([sides[picks][:, :, :4], np.ones((len(picks), 1, 4))], axis=1)
    b = np.concatenate([sides[picks][:, :, 4], np.ones((len(picks), 1))], axis=1)
    good = np.abs(np.linalg.det(a)) > 1e-12
    w = np.linalg.solve(a[good], b[good][:, :, None])[:, :, 0]
    w = w[(w > -1e-9).all(axis=1)]
    return np.abs(w @ x.T - y).sum(axis=1).min()


def test_forecast(spark, tmp_path):
    rows = made_up_buildings()
    (tmp_path / "t.txt").write_text("\n".join(f"{i}  " + "\t".join(map(repr, [int(r[0]), *r[1:].tolist()])) for i, r in enumerate(rows)) + "\n\n")
    found = forecast(fit_forecast(spark, str(tmp_path / "t.txt"), str(tmp_path / "out")), str(tmp_path / "out")).orderBy("building_id").collect()
    fenced = rows[:, [1, 2, 3, 4, 5, 9]]
    low, high = np.quantile(fenced, [0.25, 0.75], axis=0)
    kept = ((fenced >= low - 1.5 * (high - low)) & (fenced <= high + 1.5 * (high - low))).all(axis=1)
    assert [r.kept for r in found] == kept.tolist() and not kept[3] and not kept[7]
    with np.errstate(invalid="ignore"):
        even = np.column_stack([rows[:, 1], np.log(np.log(rows[kept, 2].max() + rows[kept, 2].min() - rows[:, 2])), 1 / (rows[:, 4] + 0.001), rows[:, 5], np.log(rows[:, 9])])
    mean, sd = np.nanmean(even[kept], axis=0), np.nanstd(even[kept], axis=0, ddof=1)
    unit = 0.15 * (even - mean) / sd + 0.5
    values = np.array([[r.t1, r.t2, r.t4, r.t5, r.ty] for r in found], float)
    assert np.allclose(values, unit, equal_nan=True) and np.isnan(unit[7, 1]) and found[7].forecast is None
    whole = kept & ~np.isnan(unit).any(axis=1)
    scaled = np.array([r.scaled for r in found], float)
    assert np.abs(scaled - unit[:, 4])[whole].sum() <= 1.001 * least_error(unit[whole, :4], unit[whole, 4])
    assert np.allclose([r.forecast for r in found if r.forecast], np.exp(sd[4] * (scaled[~np.isnan(scaled)] - 0.5) / 0.15 + mean[4]))
    written = spark.read.text(str(tmp_path / "out" / "transformed"))
    assert written.count() == len(rows) and written.where("value like '107 false % NA %'").count() == 1


@pytest.mark.parametrize("change, rule", [("NA", "no nulls in X3"), (None, "no duplicate rows")])
def test_broken_tables_are_refused(spark, tmp_path, change, rule):
    lines = [" ".join(["1", *map(repr, r.tolist())]).replace(".0 ", " ", 1) for r in made_up_buildings(8)]
    lines.append(lines[0] if change is None else " ".join([*lines[0].split()[:4], change, *lines[0].split()[5:]]))
    (tmp_path / "t.txt").write_text("\n".join(lines))
    with pytest.raises(ValueError, match=rule):
        fit_forecast(spark, str(tmp_path / "t.txt"), str(tmp_path / "out"))


def test_columns_come_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0.1), (None, 1 / 3), (3, None)], "a long, b double")
    write_columns(rows, str(tmp_path / "t"))
    assert sorted(read_columns(spark, str(tmp_path / "t"), rows.schema).collect(), key=str) == sorted(rows.collect(), key=str)


def test_scores_can_be_undone(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (5.0, 2.0), (None, 2.0), (9.5, 2.0)], "a double, same double")
    statistics = transforms.score_statistics(rows, ["a", "same"])
    scores = rows.select(*[transforms.unit_score(rows[c], statistics[c]).alias(c) for c in rows.columns])
    back = scores.select(*[transforms.from_unit_score(scores[c], statistics[c]).alias(c) for c in rows.columns])
    assert [r.same for r in scores.collect()] == [0.5] * 4
    assert [r.a for r in back.collect()] == pytest.approx([1.0, 5.0, None, 9.5]) and {r.same for r in back.collect()} == {2.0}
