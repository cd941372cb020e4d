"""Language identification by a bidirectional gated recurrent network over bytes.

The network is written in numpy and trained by backpropagation through time on a bounded
sample of labelled texts. It labels every byte position of a text; the mean of the position
probabilities over the whole text decides its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.storage import map_texts, unused

UNDETERMINED = "und"
HIDDEN = 8
WINDOW = 96
PAD = 256
LANES = 2048
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_CHARS = 400
STEPS = 200


def squash(x: np.ndarray) -> np.ndarray:
    """Softsign: between -1 and 1 like tanh, and several times as fast to compute."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=size)


class ByteTagger:
    """Two gated recurrent layers, one in each direction, under a softmax per position.

    Softsign takes the place of tanh and, scaled to 0..1, of the gates' sigmoid. All arrays keep lanes (parallel windows)
    in the last axis. Padding holds the update gate at 1, which leaves the state as it is.
    """

    def __init__(self, labels: list[str], rng: np.random.Generator, hidden: int = HIDDEN):
        self.labels, self.hidden = labels, hidden
        draw = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        self.weights = {"out": draw(len(labels), 2 * hidden, by=0.3), "bias": np.zeros((len(labels), 1), np.float32)}
        for side in "fb":
            self.weights["in" + side] = draw(3 * hidden, 257, by=0.3)
            self.weights["re" + side] = draw(3 * hidden, hidden, by=0.3)
        self._hold_padding()

    def _hold_padding(self) -> None:
        for side in "fb":
            self.weights["in" + side][:, PAD] = 0
            self.weights["in" + side][:self.hidden, PAD] = 1e9

    def _run(self, codes: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """States (positions, hidden, lanes) after each byte of ``codes`` (positions, lanes)."""
        n = self.hidden
        table, recurrent = self.weights["in" + side], self.weights["re" + side]
        state = np.zeros((n, codes.shape[1]), np.float32)
        states = np.empty((len(codes), *state.shape), np.float32)
        for t in range(len(codes)) if side == "f" else range(len(codes) - 1, -1, -1):
            given, fed_back = np.take(table, codes[t], axis=1, mode="clip"), recurrent @ state
            gates = squash(given[:2 * n] + fed_back[:2 * n])
            gates *= 0.5
            gates += 0.5
            new = squash(given[2 * n:] + gates[n:] * fed_back[2 * n:])
            if trace is not None:
                trace.append((t, state, gates, fed_back[2 * n:], new))
            state = new + gates[:n] * (state - new)
            states[t] = state
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = np.matmul(self.weights["out"], states) + self.weights["bias"]
        np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
        return scores / scores.sum(axis=1, keepdims=True)

    def position_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """(positions, labels, lanes)"""
        return self._probabilities(np.concatenate([self._run(codes, "f"), self._run(codes, "b")], axis=1))

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of all positions, each lane labelled ``target``, and its gradients."""
        n, traces = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self._run(codes, s, traces[s]) for s in "fb"], axis=1)
        found = self._probabilities(states)
        lanes, real = np.arange(codes.shape[1]), (codes != PAD).astype(np.float32) / max(1, (codes != PAD).sum())
        loss = float(-(np.log(found[:, target, lanes] + 1e-9) * real).sum())
        found[:, target, lanes] -= 1
        found *= real[:, None, :]
        grads = {"out": np.einsum("tcb,thb->ch", found, states, optimize=True), "bias": found.sum(axis=(0, 2))[:, None]}
        below = np.matmul(self.weights["out"].T, found)
        for k, side in enumerate("fb"):
            recurrent = self.weights["re" + side]
            to_table, to_recurrent = np.zeros((257, 3 * n), np.float32), np.zeros_like(recurrent)
            carried = np.zeros((n, codes.shape[1]), np.float32)
            for t, before, gates, fed_back, new in reversed(traces[side]):
                carried = carried + below[t, k * n:(k + 1) * n]
                hold, reset = gates[:n], gates[n:]
                d_new = carried * (1 - hold) * (1 - np.abs(new)) ** 2
                d_gates = (np.concatenate([carried * (before - new), d_new * fed_back])
                           * 0.5 * (1 - np.abs(2 * gates - 1)) ** 2)
                np.add.at(to_table, codes[t], np.concatenate([d_gates, d_new]).T)
                d_back = np.concatenate([d_gates, d_new * reset])
                to_recurrent += d_back @ before.T
                carried = carried * hold + recurrent.T @ d_back
            grads["in" + side], grads["re" + side] = to_table.T, to_recurrent
        return loss, grads

    def fit(self, texts: list[bytes], targets: np.ndarray, rng: np.random.Generator, steps: int = STEPS,
            lanes: int = 64, rate: float = 0.02) -> None:
        """Adam over random windows of the texts, as many of each language."""
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        members = [np.flatnonzero(targets == k) for k in range(len(self.labels))]
        for step in range(1, steps + 1):
            wanted = rng.integers(0, len(members), lanes)
            codes = np.full((WINDOW, lanes), PAD, np.int64)
            for lane, label in enumerate(wanted):
                text = texts[rng.choice(members[label])]
                start = rng.integers(0, max(1, len(text) - WINDOW // 2))
                part = np.frombuffer(text[start:start + WINDOW], np.uint8)
                codes[:len(part), lane] = part
            _, grads = self.gradients(codes, wanted)
            for name, g in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step))
                                       / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
            self._hold_padding()

    def text_probabilities(self, texts: list[str]) -> np.ndarray:
        """(texts, labels): the mean over every byte position of each whole text."""
        coded = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
        windows = np.array([-(-len(c) // WINDOW) for c in coded])
        padded = b"".join(c.ljust(w * WINDOW, b"\0") for c, w in zip(coded, windows))
        codes = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).astype(np.int16)
        owner = np.repeat(np.arange(len(texts)), windows)
        sizes = np.array([len(c) for c in coded])
        last = np.cumsum(windows)[windows > 0] - 1
        over = (sizes - (windows - 1) * WINDOW)[windows > 0]
        codes[last] = np.where(np.arange(WINDOW) < over[:, None], codes[last], PAD)
        total = np.zeros((len(texts), len(self.labels)))
        for start in range(0, len(codes), LANES):
            part = codes[start:start + LANES].T.astype(np.int64, order="C")
            found = (self.position_probabilities(part) * (part != PAD)[:, None, :]).sum(axis=0)
            np.add.at(total, owner[start:start + LANES], found.T)
        return total / np.maximum(1, sizes)[:, None]


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, label_col: str,
                    per_language: int) -> list[tuple[str, str]]:
    """Up to ``per_language`` (text part, label) pairs of each label, chosen by a hash of the id.

    Rows without a label or a letter are no examples.
    """
    usable = docs.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    if not counts:
        return []
    pick = F.shiftrightunsigned(F.xxhash64(id_col), 1) / F.lit(2.0 ** 63)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2.0 * per_language / n))])
    middle = F.greatest(F.lit(1), F.floor(F.length(text_col) / 2).cast("int") - SAMPLE_CHARS // 2)
    few = (usable.select(F.col(label_col).alias("label"), F.substring(F.col(text_col), middle, F.lit(SAMPLE_CHARS))
                         .alias("text"), pick.alias("pick"))
           .where(F.col("pick") <= share[F.col("label")])
           .withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy("pick", "text")))
           .where(F.col("n") <= per_language))
    return sorted((r.text, r.label) for r in few.select("text", "label").collect())


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                         per_language: int = SAMPLE_PER_LANGUAGE) -> ByteTagger | None:
    """A network for the labels of ``docs``, or None if no row has both a label and a letter."""
    sample = labelled_sample(docs, id_col, text_col, label_col, per_language)
    if not sample:
        return None
    labels = sorted({label for _, label in sample})
    rng = np.random.default_rng(5)
    model = ByteTagger(labels, rng)
    model.fit([t.lower().encode("utf-8", "surrogatepass") for t, _ in sample],
              np.array([labels.index(label) for _, label in sample]), rng)
    return model


def predict_languages(docs: DataFrame, model: ByteTagger | None, text_col: str = "text",
                      keep_text: bool = False, into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs``, without its text unless ``keep_text``, with a language and its pooled probability.

    These two go ``into`` the named columns, in place of columns that have these names. Only
    the text is looked at. Null texts and texts without a letter, or all texts if there is no
    model, are `UNDETERMINED` with score 0.
    """
    kept = [name for name in docs.columns if name.lower() not in into and (keep_text or name != text_col)]
    letters, = unused(docs, "has_letters")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            names, scores = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
            at = np.flatnonzero(rows[letters]) if model else []
            if len(at):
                found = model.text_probabilities(rows[text_col].iloc[at].tolist())
                names[at] = np.array(model.labels, object)[found.argmax(axis=1)]
                scores[at] = np.minimum(1.0, found.max(axis=1))
            yield rows[kept].assign(**{into[0]: names, into[1]: scores})

    given = docs.withColumn(letters, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    schema = docs.select(kept).schema.add(into[0], "string").add(into[1], "double")
    return map_texts(given, run, schema)


def keep_known_languages(docs: DataFrame, model: ByteTagger | None, text_col: str = "text",
                         label_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` with a text in a language the model knows; ``label_col`` becomes the prediction.

    All other columns pass through, whatever their names.
    """
    into = tuple(unused(docs, "lang_pred", "score"))
    found = predict_languages(docs, model, text_col, keep_text=True, into=into)
    return (found.where(F.col(into[0]) != UNDETERMINED).withColumn(label_col, F.col(into[0]))
            .select(docs.columns))
