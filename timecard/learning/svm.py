"""One-vs-rest linear SVMs (hinge loss, L2 penalty) fitted by dual coordinate ascent inside tasks.

Objective for class k with labels y in {+1, -1}, over the n rows of a problem:
    (1/n) sum_i max(0, 1 - y_ik w_k . x_i) + (reg / 2) ||w_k||^2
An intercept is the weight of a feature that every row has. Each row has a dual variable for each model, from 0 to 1, and
w = sum_i alpha_i y_i x_i / (reg n). Ascent changes one row's variables at a time. The gap between the objective and its
dual bounds how far the weights are from the best ones; fitting stops when it is small. It bounds this for any weights, so two
things make it small sooner: ascent goes on from the mean of a few epochs, which swings less than the last one, and the
weights may be a little longer than the dual's, as these leave many rows just short of their margin.

Rows are dealt into parts. A small problem is one part and is fitted by one task for each few classes. With more parts,
each task improves its own rows' variables against the common weights, and what the rows add to these is summed up by
feature before the next round. Only features that several parts have are exchanged: the weights of all others follow from
a part's own variables. A part takes its changes to a feature's weight times the number of parts that have the feature, since
the others change it as well. Weights are rows of a DataFrame, spread by feature: neither the driver nor a broadcast ever holds them.
"""

from __future__ import annotations

import math
import pickle
import sys
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecard.session import cut_lineage, keep_table

# Tasks run the numpy code below; ship it with each task so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_PART = 1 << 15
BLOCK_ROWS = 128
# Models that one task fits together: some classes of one setting, or all classes of few settings.
CLASSES_PER_TASK, MODELS_PER_TASK = 12, 800
# The same for problems of several parts, whose tasks keep a state between rounds.
MODELS_PER_PART = 100
# Epochs between two looks at the gaps, for a problem of one part and for one of several.
EPOCHS_PER_ROUND, EPOCHS_PER_EXCHANGE = 8, 4
# Lengths that the weights are tried with, as multiples of the dual's.
LENGTHS = np.array([1, 1.01, 1.02, 1.04, 1.07, 1.1], dtype=np.float32)
INTERCEPT = -1  # index of the feature that every row has

WEIGHT, DUALS, REPORT, SCORES, ROWS = range(5)
UNIT = ["problem", "models", "part"]
UNIT_SCHEMA = "problem int, models int, part int"
WEIGHTS_SCHEMA = "problem int, first_class int, index long, weights binary"
STEP_SCHEMA = f"{UNIT_SCHEMA}, kind int, index long, vector binary, figures array<double>"


@dataclass(frozen=True)
class SvmSettings:
    """`tol` is the largest duality gap, as a share of what always guessing the more frequent side would lose."""

    reg_param: float = 1e-4
    fit_intercept: bool = True
    tol: float = 0.05
    max_epochs: int = 500


@dataclass(frozen=True)
class ModelGroup:
    """Models that tasks fit together: some classes, under settings that agree on the intercept."""

    first_class: int
    last_class: int
    settings: tuple[int, ...]
    reg: tuple[float, ...]
    intercept: bool

    def classes(self) -> np.ndarray:
        return np.tile(np.arange(self.first_class, self.last_class), len(self.settings))

    def penalties(self) -> np.ndarray:
        return np.repeat(self.reg, self.last_class - self.first_class)


def _model_groups(settings: list[SvmSettings], n_classes: int, classes: int, models: int) -> list[ModelGroup]:
    """Cut settings times classes into groups of at most `classes` classes and about `models` models."""
    size, groups = max(1, models // classes), []
    for intercept in (False, True):
        # like penalties need about as many steps, so they are fitted together
        own = sorted((s.reg_param, i) for i, s in enumerate(settings) if s.fit_intercept == intercept)
        for at in range(0, len(own), size):
            reg, numbers = zip(*own[at:at + size])
            groups += [ModelGroup(k, min(k + classes, n_classes), numbers, reg, intercept)
                       for k in range(0, n_classes, classes)]
    return groups


class _Rows:
    """A part's rows as numpy arrays over the features that occur in it."""

    def __init__(self, table: pa.Table, intercept: bool) -> None:
        lists = table.column("idx").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        index, self.value = lists.flatten().to_numpy(), table.column("val").combine_chunks().flatten().to_numpy()
        if intercept:
            rows = np.arange(len(sizes))
            owner, index = np.append(owner, rows), np.append(index, np.full(len(rows), INTERCEPT))
            self.value = np.append(self.value, np.ones(len(rows)))
        order = np.argsort(owner, kind="stable")
        self.value = self.value[order].astype(np.float32)
        self.features, at = np.unique(index[order], return_inverse=True)
        self.at = at.astype(np.int32)
        self.starts = np.searchsorted(owner[order], np.arange(len(sizes) + 1))

    def dense(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the features that these rows have, and their values as a matrix."""
        places = np.concatenate([np.arange(self.starts[r], self.starts[r + 1]) for r in rows])
        features, at = np.unique(self.at[places], return_inverse=True)
        found = np.zeros((len(rows), len(features)), dtype=np.float32)
        np.add.at(found, (np.repeat(np.arange(len(rows)), np.diff(self.starts)[rows]), at), self.value[places])
        return features, found


class _Fit:
    """Weights and dual variables of a group's models over one part's fitted rows; `sharing` counts each feature's parts."""

    def __init__(self, rows: _Rows, fitted: np.ndarray, labels: np.ndarray, classes: np.ndarray, scale: np.ndarray,
                 weights: np.ndarray, duals: np.ndarray, sharing: np.ndarray) -> None:
        self.rng, self.scale, self.weights, self.duals = np.random.default_rng(7), scale, weights, duals
        self.sharing = sharing[:, None]
        self.signs = np.where(labels[:, None] == classes, np.float32(1), np.float32(-1))
        order, self.blocks = self.rng.permutation(len(fitted)), []
        for at in range(0, len(order), BLOCK_ROWS):
            own = order[at:at + BLOCK_ROWS]
            features, values = rows.dense(fitted[own])
            self.blocks.append((own, features, values, (values * sharing[features]) @ values.T))

    def gaps(self) -> np.ndarray:
        """Each model's duality gap for each of LENGTHS, summed over the rows."""
        total = np.zeros((len(LENGTHS), len(self.scale)))
        for own, features, values, _ in self.blocks:
            reached, duals = self.signs[own] * (values @ self.weights[features]), self.duals[own]
            # over all rows, duals times margins add up to the penalty's part, which grows with the square of the length
            norm, gained = (duals * reached).sum(axis=0), duals.sum(axis=0)
            for n, length in enumerate(LENGTHS):
                total[n] += np.maximum(0, 1 - length * reached).sum(axis=0) - gained + (length ** 2 + 1) / 2 * norm
        return total

    def improve(self, epochs: int) -> None:
        """Run some epochs and take the mean of what they reach; later ones count more."""
        weights, duals = self.weights.copy(), self.duals.copy()
        for n in range(epochs):
            self.epoch()
            share = np.float32(2 / (n + 2))
            weights += share * (self.weights - weights)
            duals += share * (self.duals - duals)
        self.weights, self.duals = weights, duals

    def epoch(self) -> None:
        """Improve every row's dual variables once, in random order."""
        for number in self.rng.permutation(len(self.blocks)):
            own, features, values, products = self.blocks[number]
            margins, duals, signs = values @ self.weights[features], self.duals[own], self.signs[own]
            step = 1 / (np.maximum(np.diag(products), 1e-12)[:, None] * self.scale)
            settled = np.clip(duals + (1 - signs * margins) * step, 0, 1) == duals
            changes, moved, new = np.zeros_like(duals), np.empty_like(margins), np.empty_like(self.scale)
            for row in self.rng.permutation(np.flatnonzero(~settled.all(axis=1))).tolist():
                sign, dual = signs[row], duals[row]
                np.multiply(sign, margins[row], out=new)
                np.subtract(1, new, out=new)
                new *= step[row]
                new += dual
                np.maximum(new, 0, out=new)
                np.minimum(new, 1, out=new)
                change = changes[row]
                np.subtract(new, dual, out=change)
                change *= sign
                change *= self.scale
                dual[:] = new
                np.multiply(products[row][:, None], change, out=moved)
                margins += moved
            self.duals[own] = duals
            self.weights[features] += self.sharing[features] * (values.T @ changes)

    def keep(self, models: np.ndarray) -> None:
        """Go on with these models only."""
        self.scale, self.signs = self.scale[models], self.signs[:, models]
        self.weights, self.duals = (np.ascontiguousarray(a[:, models]) for a in (self.weights, self.duals))


@dataclass(frozen=True)
class _Problem:
    """What all tasks of a problem know: its fitted rows by class, and its parts."""

    counts: tuple[int, ...]
    parts: int

    def limits(self, classes: np.ndarray, tol: float) -> np.ndarray:
        """The largest gap sum at which each class's model is done."""
        own = np.array(self.counts)[classes]
        return tol * 2 * np.maximum(np.minimum(own, sum(self.counts) - own), 1)


def _rows_of(unit: tuple, kinds: list[int], index: list[int], vector: list, figures: list) -> pa.Table:
    n = len(kinds)
    columns = [*([value] * n for value in unit), kinds, index, vector, figures]
    types = [pa.int32()] * 4 + [pa.int64(), pa.binary(), pa.list_(pa.float64())]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=[*UNIT, "kind", "index", "vector", "figures"])


def _unpacked(rows: pa.Table, intercept: bool) -> tuple[_Rows, np.ndarray, np.ndarray, np.ndarray]:
    """A part's rows, their labels, the fitted ones in an order that is always the same, and the others."""
    fit = rows.column("fit").to_numpy()
    order = np.argsort(rows.column("row").to_numpy(), kind="stable")
    return _Rows(rows, intercept), rows.column("label").to_numpy(), order[fit[order]], np.flatnonzero(~fit)


def _alone(groups: list[ModelGroup], problems: list[_Problem], tol: float, epochs: int,
           score: bool) -> Callable[[pa.Table], pa.Table]:
    """Fit a group of models on a problem of one part.

    With `score`, the held-out rows are predicted, and only how many of them are right comes back.
    """
    def fit(rows: pa.Table) -> pa.Table:
        unit = tuple(rows.column(name)[0].as_py() for name in UNIT)
        problem, group = problems[unit[0]], groups[unit[1]]
        (data, labels, fitted, held), classes = _unpacked(rows, group.intercept), group.classes()
        scale = (1 / (group.penalties() * sum(problem.counts))).astype(np.float32)
        now = _Fit(data, fitted, labels[fitted], classes, scale, np.zeros((len(data.features), len(classes)), dtype=np.float32),
                   np.zeros((len(fitted), len(classes)), dtype=np.float32), np.ones(len(data.features), dtype=np.float32))
        gaps, done = _fit_alone(now, problem.limits(classes, tol), epochs)
        if score:
            return _scored(unit, problem, group, data, labels, held, done)
        return pa.concat_tables([_weight_rows(unit, data.features, done), _rows_of(unit, [REPORT], [0], [None], [gaps.tolist()])])
    return fit


def _weight_rows(unit: tuple, features: np.ndarray, weights: np.ndarray, figures: list | None = None) -> pa.Table:
    n = len(features)
    return _rows_of(unit, [WEIGHT] * n, features.tolist(), [v.tobytes() for v in weights], figures or [None] * n)


def _packer(groups: list[ModelGroup]) -> Callable[[pa.Table], pa.Table]:
    """A part's rows as one value, so that rounds need neither sort nor index them again."""
    def pack(rows: pa.Table) -> pa.Table:
        unit = tuple(rows.column(name)[0].as_py() for name in UNIT)
        data, *others = _unpacked(rows, groups[unit[1]].intercept)
        packed = zlib.compress(pickle.dumps((vars(data), *others), protocol=5), 1)  # arrays only, which any process can read
        return _rows_of(unit, [ROWS], [0], [packed], [None])
    return pack


def _stepper(groups: list[ModelGroup], problems: list[_Problem], closed: dict[tuple[int, int], np.ndarray],
             lengths: dict[tuple[int, int], np.ndarray], epochs: int, last: str) -> Callable[[pa.Table], pa.Table]:
    """One part's share of a round: the gaps of all models, and `epochs` epochs for those that are not `closed`.

    The state has the common weights of features that other parts have too, with the number of these parts, and the part's
    dual variables. What comes back has what the part's rows add to these weights. `last` asks for the end result instead, with
    weights of the given `lengths`: 'weights', what the rows add to the weights of all features, or 'scores', how many
    held-out rows are right.
    """
    def step(state: pa.Table) -> pa.Table:
        unit = tuple(state.column(name)[0].as_py() for name in UNIT)
        problem, group = problems[unit[0]], groups[unit[1]]
        classes, kinds = group.classes(), state.column("kind").to_numpy()
        common, known, rows = (state.filter(pa.array(kinds == kind)) for kind in (WEIGHT, DUALS, ROWS))
        arrays, labels, fitted, held = pickle.loads(zlib.decompress(rows.column("vector")[0].as_py()))
        data = _Rows.__new__(_Rows)
        vars(data).update(arrays)
        scale = (1 / (group.penalties() * sum(problem.counts))).astype(np.float32)
        duals = np.zeros((len(fitted), len(classes)), dtype=np.float32)
        if known.num_rows:
            duals[:] = np.frombuffer(zlib.decompress(known.column("vector")[0].as_py()), np.float32).reshape(duals.shape)
        common = common.filter(pa.array(np.isin(common.column("index").to_numpy(), data.features)))  # not all have an intercept
        shared, counts = np.searchsorted(data.features, common.column("index").to_numpy()), common.column("figures").to_pylist()
        sharing = np.ones(len(data.features), dtype=np.float32)
        sharing[shared] = [count for count, in counts]
        now = _Fit(data, fitted, labels[fitted], classes, scale,
                   np.zeros((len(data.features), len(classes)), dtype=np.float32), duals, sharing)
        for own, features, values, _ in now.blocks if known.num_rows else ():
            now.weights[features] += values.T @ (duals[own] * now.signs[own] * scale)
        if last == "weights":
            return _weight_rows(unit, data.features, now.weights * lengths[unit[:2]])
        added = now.weights[shared]
        if known.num_rows and len(shared):
            now.weights[shared] = np.frombuffer(b"".join(common.column("vector").to_pylist()), np.float32).reshape(len(shared), -1)
        if last == "scores":
            return _scored(unit, problem, group, data, labels, held, now.weights * lengths[unit[:2]])
        gaps, open_ = now.gaps(), np.flatnonzero(~closed[unit[:2]])
        if len(open_):
            now.keep(open_)
            before = now.weights[shared]
            now.improve(epochs)
            duals[:, open_] = now.duals
            added[:, open_] += (now.weights[shared] - before) / sharing[shared, None]
        return pa.concat_tables([
            _weight_rows(unit, data.features[shared], added, counts),
            _rows_of(unit, [DUALS, REPORT], [0, 0], [zlib.compress(duals.tobytes(), 1), None], [None, gaps.ravel().tolist()])])
    return step


def _fit_alone(now: _Fit, limits: np.ndarray, epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit each model until its gap is within its limit, for `epochs` epochs at most; gaps and weights."""
    gaps, done, left = np.zeros(len(limits)), now.weights.copy(), np.arange(len(limits))
    for run in range(EPOCHS_PER_ROUND, epochs + EPOCHS_PER_ROUND, EPOCHS_PER_ROUND):
        now.improve(EPOCHS_PER_ROUND)
        found = now.gaps()
        gaps[left] = found.min(axis=0)
        open_ = gaps[left] > limits[left]
        if not open_.all() or run >= epochs:
            done[:, left] = now.weights * LENGTHS[found.argmin(axis=0)]
            now.keep(open_)
            left = left[open_]
        if not len(left):
            break
    return gaps, done


def _scored(unit: tuple, problem: _Problem, group: ModelGroup, data: _Rows, labels: np.ndarray, held: np.ndarray,
            weights: np.ndarray) -> pa.Table:
    """How many held-out rows there are, and how many of them each setting's models get right."""
    weights = np.where(np.array(problem.counts)[group.classes()] > 0, weights, np.nan)
    right = np.zeros(len(group.settings))
    for at in range(0, len(held), BLOCK_ROWS):
        own = held[at:at + BLOCK_ROWS]
        features, values = data.dense(own)
        margins = (values @ weights[features]).reshape(len(own), len(group.settings), -1)
        margins[np.isnan(margins)] = -np.inf  # classes without fitted rows
        right += (margins.argmax(axis=2) == labels[own, None]).sum(axis=0)
    return _rows_of(unit, [SCORES], [len(held)], [None], [right.tolist()])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each part the sum of what all parts add to a feature's weights."""
    given = list(batches)
    if not given:
        return
    table = pa.Table.from_batches(given)
    models = np.stack([table.column(name).to_numpy() for name in UNIT[:2]], axis=1)
    for own in np.unique(models, axis=0):
        part = table.filter(pa.array((models == own).all(axis=1)))
        part = part.take(np.lexsort([part.column("part").to_numpy(), part.column("index").to_numpy()]))
        index = part.column("index").to_numpy()
        starts = np.flatnonzero(np.diff(index, prepend=index[0] - 1))
        added = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.float32).reshape(len(index), -1)
        total = [v.tobytes() for v in np.add.reduceat(added, starts)]
        vectors = [total[n] for n in np.repeat(np.arange(len(starts)), np.diff(starts, append=len(index)))]
        yield from part.set_column(part.schema.get_field_index("vector"), "vector", pa.array(vectors, pa.binary())).to_batches()


def _summed(out: DataFrame) -> DataFrame:
    return out.where(F.col("kind") == WEIGHT).repartition("problem", "models", "index").mapInArrow(_add_up, STEP_SCHEMA)


def _run(matrix: DataFrame, groups: list[ModelGroup], problems: list[_Problem], tol: float, epochs: int,
         score: bool) -> DataFrame:
    """Fit all groups on all problems; the rows of the last step."""
    parts = problems[0].parts
    units = len(groups) * len(problems) * parts
    every = F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1))).alias("models")
    part = F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part")  # parts should be alike, however rows are numbered
    dealt = matrix.select("problem", every, part, "row", "label", "fit", "idx", "val")
    if parts == 1:
        return dealt.repartitionByRange(units, *UNIT).groupBy(*UNIT).applyInArrow(
            _alone(groups, problems, tol, epochs, score), STEP_SCHEMA)

    packed = cut_lineage(dealt.repartitionByRange(units, *UNIT).groupBy(*UNIT).applyInArrow(_packer(groups), STEP_SCHEMA))
    found = matrix.select("problem", part, F.explode(F.array_append("idx", F.lit(INTERCEPT).cast("long"))).alias("index"))
    shared = found.groupBy("problem", "index").agg(F.collect_set("part").alias("parts")).where(F.size("parts") > 1)
    state = shared.select("problem", F.explode("parts").alias("part"), "index",
                          F.array(F.size("parts").cast("double")).alias("figures")).select(
        "problem", every, "part", F.lit(WEIGHT).alias("kind"), "index", F.lit(None).cast("binary").alias("vector"), "figures")
    limits = {(p, m): problem.limits(group.classes(), tol) for p, problem in enumerate(problems) for m, group in enumerate(groups)}
    closed = {unit: np.zeros(len(limit), dtype=bool) for unit, limit in limits.items()}
    lengths = {unit: np.ones(len(limit), dtype=np.float32) for unit, limit in limits.items()}

    def step(last: str = "") -> DataFrame:
        number = (F.col("problem") * len(groups) + F.col("models")) * parts + F.col("part")
        return (packed.unionByName(state).withColumn("unit", number).repartitionById(units, "unit").groupBy("unit")
                .applyInArrow(_stepper(groups, problems, closed, lengths, EPOCHS_PER_EXCHANGE, last), STEP_SCHEMA))

    for _ in range(0, epochs, EPOCHS_PER_EXCHANGE):
        out = cut_lineage(step())
        gaps = {unit: np.zeros((len(LENGTHS), len(limit))) for unit, limit in limits.items()}
        for row in out.where(F.col("kind") == REPORT).select("problem", "models", F.posexplode("figures")).groupBy(
                "problem", "models", "pos").agg(F.sum("col").alias("gap")).collect():
            gaps[row.problem, row.models].flat[row.pos] = row.gap
        lengths = {unit: LENGTHS[found.argmin(axis=0)] for unit, found in gaps.items()}
        closed = {unit: gaps[unit].min(axis=0) <= limit for unit, limit in limits.items()}
        if all(done.all() for done in closed.values()):
            break  # the state that this round began with is the result
        state = _summed(out).unionByName(out.where(F.col("kind") == DUALS))
    return cut_lineage(step("scores") if score else _summed(step("weights")))


def _problems(matrix: DataFrame, n_classes: int) -> list[_Problem]:
    """Fitted rows of each problem by class."""
    found = matrix.where("fit").groupBy("problem", "label").count().collect()
    counts = np.zeros((max((row.problem for row in found), default=-1) + 1, n_classes), dtype=int)
    for row in found:
        counts[row.problem, row.label] = row["count"]
    if not len(counts) or not counts.sum(axis=1).all():
        raise ValueError("no training rows")
    parts = math.ceil(counts.sum(axis=1).max() / ROWS_PER_PART)
    return [_Problem(tuple(own), parts) for own in counts.tolist()]


def fit(matrix: DataFrame, n_classes: int, settings: SvmSettings = SvmSettings()) -> DataFrame:
    """Weights of one model for each problem of `matrix`: problem, first_class, index, weights (32-bit floats).

    `matrix` has problem (from 0), row (a number that tells rows apart), label, fit (whether the row is learned from), idx
    and val. It is read several times. A row of the result holds the weights of several classes, from first_class on. A class that
    a problem has no rows of is never predicted there; a row with first_class -1 - label says so.
    """
    problems = _problems(matrix, n_classes)
    groups = (_model_groups([settings], n_classes, CLASSES_PER_TASK, MODELS_PER_TASK) if problems[0].parts == 1
              else _model_groups([settings], n_classes, min(n_classes, MODELS_PER_PART), MODELS_PER_PART))
    out = _run(matrix.where("fit"), groups, problems, settings.tol, settings.max_epochs, False)
    first = F.element_at(F.array(*(F.lit(group.first_class) for group in groups)), F.col("models") + 1)
    absent = [(p, -1 - label, INTERCEPT, b"") for p, problem in enumerate(problems)
              for label, n in enumerate(problem.counts) if n == 0]
    found = out.where(F.col("kind") == WEIGHT).select("problem", first.alias("first_class"), "index", F.col("vector").alias("weights"))
    return found.dropDuplicates(["problem", "first_class", "index"]).union(
        matrix.sparkSession.createDataFrame(absent, WEIGHTS_SCHEMA))


def held_out_accuracy(matrix: DataFrame, n_classes: int, settings: list[SvmSettings]) -> list[float]:
    """Mean over the problems of each setting's accuracy on the rows that are not fitted.

    All settings and problems are fitted in one pass over `matrix` (see `fit`); only counts come back.
    """
    problems = _problems(matrix, n_classes)
    groups = _model_groups(settings, n_classes, n_classes, MODELS_PER_TASK if problems[0].parts == 1 else MODELS_PER_PART)
    out = _run(matrix, groups, problems, settings[0].tol, settings[0].max_epochs, True)
    shares = (out.where(F.col("kind") == SCORES).select("problem", "models", "index", F.posexplode("figures"))
              .groupBy("problem", "models", "pos").agg((F.sum("col") / F.sum("index")).alias("share"))
              .groupBy("models", "pos").agg(F.avg("share").alias("share")).collect())
    found = {groups[row.models].settings[row.pos]: row.share for row in shares}
    return [found[number] for number in range(len(settings))]


def predict(vectors: DataFrame, weights: DataFrame, key: list[str]) -> DataFrame:
    """(problem, key, predicted_label, confidence): the class with the largest margin, the lowest one among equals.

    confidence is that margin less the highest one of any other class.
    `vectors` has problem, key, idx and val. Rows are dealt into parts, and each part gets the weights it needs.
    """
    vectors = keep_table(vectors.select("problem", *key, "idx", "val"))
    parts = vectors.count() // ROWS_PER_PART + 1
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"))
    needed = dealt.select("problem", "part", F.explode(F.array_append("idx", F.lit(INTERCEPT).cast("long"))).alias("index")).distinct()
    needed = needed.join(weights, ["problem", "index"]).select(
        F.col("problem").alias("for_problem"), F.col("part").alias("for_part"), "first_class", "index", "weights")
    names = ["problem", *key, "predicted_label", "confidence"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select("problem", *key).schema)

    def choose(rows: pa.Table, known: pa.Table) -> pa.Table:
        data, classes = _Rows(rows, True), known.column("first_class").to_numpy()
        absent = -1 - classes[classes < 0]
        labels, top, second = np.zeros(rows.num_rows, dtype=np.int32), *np.full((2, rows.num_rows), -np.inf)
        for first in np.unique(classes[classes >= 0]):
            own = known.filter(pa.array(classes == first))
            stored = np.frombuffer(b"".join(own.column("weights").to_pylist()), np.float32).reshape(own.num_rows, -1)
            matrix = np.zeros((len(data.features), stored.shape[1]), dtype=np.float32)
            matrix[np.searchsorted(data.features, own.column("index").to_numpy())] = stored
            margins = np.add.reduceat(data.value[:, None] * matrix[data.at], data.starts[:-1])
            margins[:, np.isin(first + np.arange(margins.shape[1]), absent)] = -np.inf
            ordered = np.sort(np.column_stack([margins, np.full(len(margins), -np.inf)]), axis=1)
            labels = np.where(ordered[:, -1] > top, first + margins.argmax(axis=1), labels).astype(np.int32)
            second = np.max([second, ordered[:, -2], np.minimum(top, ordered[:, -1])], axis=0)
            top = np.maximum(top, ordered[:, -1])
        return pa.table([*(rows.column(name) for name in names[:-2]), pa.array(labels), pa.array(top - second)], names=names)

    return dealt.groupBy("problem", "part").cogroup(needed.groupBy("for_problem", "for_part")).applyInArrow(
        choose, f"{schema}, predicted_label int, confidence double")


def by_class(weights: DataFrame) -> DataFrame:
    """(problem, index, label, weight): the weights other than 0, one row for each class."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problem, first, index = (batch.column(n).to_numpy() for n in range(3))
            values = [np.frombuffer(v, np.float32) for v in batch.column(3).to_pylist()]
            row = np.repeat(np.arange(len(values)), list(map(len, values)))
            label = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
            weight = np.concatenate([np.zeros(0, np.float32), *values]).astype(float)
            kept = np.flatnonzero(weight)
            yield pa.RecordBatch.from_arrays(
                [pa.array(problem[row][kept], pa.int32()), pa.array(index[row][kept], pa.int64()),
                 pa.array(label[kept], pa.int32()), pa.array(weight[kept])], names=["problem", "index", "label", "weight"])
    return weights.where("first_class >= 0").select("problem", "first_class", "index", "weights").mapInArrow(
        unpack, "problem int, index long, label int, weight double")
