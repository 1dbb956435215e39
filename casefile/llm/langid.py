"""Language identification by the nearest of several centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

SIZE = 1 << 12
LETTER = regex.compile(r"\p{L}")
# Everything in ASCII but letters separates words.
WORDS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """Counts of a text's hashed byte bigrams and trigrams, in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode().translate(WORDS), np.uint8).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    grams = np.concatenate([pairs, pairs[:-1] * np.uint32(65537) + codes[2:] + np.uint32(1 << 24)])
    counts = np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=SIZE)
    counts[_SPACES] = 0
    return counts


_SPACES = (np.array([32 * 257 + 32, (32 * 257 + 32) * 65537 + 32 + (1 << 24)], np.uint64).astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(20)


def unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fullness(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The share of a full text's similarity to expect of each row of gram counts: it grows
    with the root of the number of distinct grams, up to ``size`` of them."""
    return np.sqrt(np.minimum(1, (counts > 0).sum(1) / size))


@dataclass
class Centroids:
    """Unit centroids, the language of each, the similarity below which it rejects a full
    text, and the number of distinct grams that make a text full."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: np.ndarray
    least: np.ndarray
    size: np.ndarray

    def predict(self, counts: np.ndarray) -> pd.DataFrame:
        """``language, score`` (cosine, 0 to 1) and ``rejected`` for rows of gram counts."""
        closeness = unit(np.log1p(counts, dtype=np.float32) * self.idf) @ self.vectors.T
        nearest = closeness.argmax(1)
        score = np.clip(closeness[np.arange(len(nearest)), nearest], 0, 1).astype(float)
        return pd.DataFrame({"language": self.languages[nearest], "score": score, "rejected": score < self.least[nearest] * fullness(counts, self.size[nearest])})


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most ``k`` unit centroids of unit vectors: spherical k-means from far-apart starts."""
    centres = unit(rows.mean(0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = unit(np.stack([rows[nearest == i].mean(0) for i in np.unique(nearest)]))
    return centres


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        rows_per_language: int = 500, clusters: int = 4, slack: float = 0.5) -> Centroids | None:
    """Learn centroids from a sample of labelled rows, drawn by a hash of their ids.

    The sample holds about ``rows_per_language`` rows of each language, or all it has; the
    driver keeps one vector for each. Rows without a language, an id or a letter are left
    out, and None is returned if no row remains. A language rejects texts with less than
    ``slack`` times the similarity that 99 % of its sample rows have to centroids of rows
    other than themselves; short texts need less. With a single sample text, it takes the
    lowest limit of the other languages.
    """
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("id").isNotNull())
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    share = [(r.lang, min(1_000_000, 1_000_000 * rows_per_language // r.n + 1)) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()]
    if not share:
        return None
    bound = F.element_at(F.create_map(*(F.lit(x) for pair in share for x in pair)), F.col("lang"))
    sample = rows.where(place < bound).select("lang", _counts(F.col("text")).alias("counts")).toPandas().dropna().sort_values(["lang", "counts"])
    if not len(sample):
        return None
    counts, langs = np.stack([np.frombuffer(c, np.uint16) for c in sample["counts"]]), sample["lang"].to_numpy()
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    rows_ = unit(np.log1p(counts) * idf)
    vectors, languages, least, size = [], [], [], []
    for lang in sorted(set(langs)):
        own = rows_[langs == lang]
        centres = cluster(own, clusters)
        vectors.append(centres)
        languages += [lang] * len(centres)
        texts = np.unique(counts[langs == lang], axis=0)
        full = np.median((texts > 0).sum(1))
        halves = [unit(np.log1p(texts[i::2]) * idf) for i in (0, 1)]
        apart = [(a @ cluster(b, clusters).T).max(1) for a, b in (halves, halves[::-1])] if len(texts) > 1 else [[np.nan]]
        similar = np.concatenate(apart) / fullness(np.concatenate([texts[::2], texts[1::2]]), full)
        least += [slack * np.quantile(similar, 0.01)] * len(centres)
        size += [full] * len(centres)
    lowest = min((x for x in least if not np.isnan(x)), default=0)
    return Centroids(idf.astype(np.float32), np.vstack(vectors), np.array(languages, object), np.nan_to_num(least, nan=lowest), np.array(size))


@F.pandas_udf(BinaryType())
def _counts(texts: pd.Series) -> pd.Series:
    return pd.Series([np.minimum(gram_counts(t), 65535).astype(np.uint16).tobytes() if t and LETTER.search(t) else None for t in texts], dtype=object)


def identify(text: Column, model: Centroids | None) -> Column:
    """``struct<language, score, rejected>`` of a text column.

    A text that is null or has no letter is ``und``, scores zero and is rejected. Without
    a model every other text is ``und`` too, but is not rejected, as nothing speaks
    against it.
    """
    @F.pandas_udf("language string, score double, rejected boolean")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([_identify(texts[at:at + 256], model) for at in range(0, len(texts), 256)] or [_identify(texts, None)])

    return of_texts.asNondeterministic()(text)  # else Spark runs it once for each field read


def _identify(texts: pd.Series, model: Centroids | None) -> pd.DataFrame:
    written = np.array([bool(t and LETTER.search(t)) for t in texts], bool)
    found = pd.DataFrame({"language": UNKNOWN, "score": 0.0, "rejected": ~written}, index=texts.index)
    if model is not None and written.any():
        found.loc[written] = model.predict(np.stack([gram_counts(t) for t in texts[written]])).to_numpy()
    return found.astype({"score": float, "rejected": bool})


def of_known_language(docs: DataFrame, model: Centroids | None, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts whose language is rejected."""
    return docs.where(~identify(F.col(text_col), model)["rejected"])
