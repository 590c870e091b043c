"""Language identification in two steps: the family, then the language within it.

Telling Spanish from German is easy; telling it from Italian is not.  Linear support
vector machines, one for each pair, first vote on the language family, and then others
vote on the language within it.  All of them read the same hashed character n-grams of
the whole text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from bowser.llm.text import free_name, learned_from, read

#: Languages by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "celtic": "br cy ga gd",
    "turkic": "az kk ky tr tt ug uz",
    "iranian": "fa ku ps tg",
    "indic": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members.split()}
UNDETERMINED = "und"
FEATURE_BITS = 12
SAMPLE_PER_LANGUAGE = 1_000  # expected number of training texts, spread by the hash of their ids
FIT_STEPS = 300
REGULARIZATION = 1e-5
STEEPNESS = 4.0  # of the vote, as a function of the distance from the boundary
FITTED = ("above", "one", "two", "weights", "bias")
FITTED_TYPE = pa.schema(zip(FITTED, (pa.bool_(), pa.string(), pa.string(), pa.list_(pa.float32()), pa.float64())))
_LETTERS = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """Hashed counts of two- and three-byte sequences of the lower-cased letters, of length 1."""
    data = b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    pairs = (codes[:-1] << np.uint32(8)) | codes[1:]
    triples = (pairs[:-1] << np.uint32(8)) | codes[2:]
    hashed = np.concatenate([pairs, triples]) * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)
    weights = np.sqrt(np.bincount(hashed, minlength=1 << FEATURE_BITS)).astype(np.float32)
    return weights / max(1.0, float(np.linalg.norm(weights)))


@F.arrow_udf(ArrayType(FloatType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float32()))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


Duels = dict[tuple[str, str], tuple[np.ndarray, float]]


def _vote(names: list[str], duels: Duels, x: np.ndarray) -> tuple[str, float]:
    """The name with the highest mean vote in its duels, and that vote."""
    if len(names) == 1:
        return names[0], 1.0
    votes = dict.fromkeys(names, 0.0)
    for one, two in combinations(names, 2):
        weights, bias = duels[one, two]
        vote = 1 / (1 + np.exp(-np.clip(STEEPNESS * (weights @ x + bias), -50, 50)))
        votes[two] += vote / (len(names) - 1)
        votes[one] += (1 - vote) / (len(names) - 1)
    best = max(names, key=votes.__getitem__)
    return best, float(votes[best])


@dataclass
class LanguageModel:
    """The languages of each family, and the weights of the duels between families and within them."""

    members: dict[str, list[str]]
    families: Duels = field(default_factory=dict)
    languages: Duels = field(default_factory=dict)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a score from 0 to 1, the product of the votes for its family and for itself."""
        if not self.members:
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = _vote(list(self.members), self.families, x)
        language, surer = _vote(self.members[family], self.languages, x)
        return language, sure * surer


def fit_duel(x: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by accelerated gradients; positive means the second."""
    centre = (x[second].mean(axis=0) + x[~second].mean(axis=0)) / 2
    x = x - centre
    side = np.where(second, 1.0, -1.0).astype(np.float32)
    weight = np.where(second, 0.5 / second.sum(), 0.5 / (~second).sum()).astype(np.float32)
    top = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        top = x.T @ (weight * (x @ top))
        curvature = float(np.linalg.norm(top))
        top /= max(curvature, 1e-12)
    rate = 1 / (2.2 * curvature + REGULARIZATION)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(FIT_STEPS):
        short = np.maximum(0, 1 - side * (x @ ahead))
        new = ahead - rate * (REGULARIZATION * ahead - 2 * x.T @ (weight * side * short))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w, -float(centre @ w)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on (doc_id, text, lang) rows: about ``per_language`` texts with letters for each language.

    Each duel is fitted by a task of its own, on two such samples.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    members = defaultdict(list)
    for language in sorted(sizes):
        code = language.lower().replace("_", "-").split("-")[0]
        members[FAMILY_OF.get(code, code)].append(language)
    model = LanguageModel(dict(members))
    if len(sizes) < 2:
        return model

    # A duel between families takes as many texts as one between languages.
    plan = []
    for family, own in members.items():
        for language in own:
            duels = [(p, language == p[1], 1.0, False) for p in combinations(own, 2) if language in p]
            duels += [(p, family == p[1], 1 / len(own), True) for p in combinations(members, 2) if family in p]
            plan += [(language, *p, second, share * per_language / sizes[language], above) for p, second, share, above in duels]
    plan = labelled.sparkSession.createDataFrame(
        plan, "lang string, one string, two string, second boolean, share double, above boolean"
    )
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    widest = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, 1_000_000 * per_language / n)])
    sample = usable.where(draw < widest[F.col("lang")]).select("lang", draw.alias("draw"), _features("text").alias("x"))
    duels = sample.join(F.broadcast(plan), "lang").where(F.col("draw") < 1_000_000 * F.col("share"))

    def fit(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        second = rows["second"].to_numpy()
        weights, bias = fit_duel(x, second) if 0 < second.sum() < len(second) else (np.zeros(x.shape[1]), 0.0)
        values = [*key, weights.tolist(), bias]
        return pa.table({name: [getattr(v, "as_py", lambda v=v: v)()] for name, v in zip(FITTED, values)}, FITTED_TYPE)

    fitted = duels.groupBy("above", "one", "two").applyInArrow(
        fit, "above boolean, one string, two string, weights array<float>, bias double"
    )
    for r in fitted.toLocalIterator():
        own = model.families if r["above"] else model.languages
        own[r["one"], r["two"]] = (np.array(r["weights"], np.float32), r["bias"])
    return model


def predicted(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score) for each text; ``und`` with score 0 where it is NULL or has no letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [(UNDETERMINED, 0.0) if t is None else shared.value.predict(t) for t in texts.to_pylist()]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
            )

    return predict(F.when(has_letter(text), text))


def identified(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    Those without any letter are rejected.  ``labelled`` has (doc_id, text, lang) to learn from;
    without any label no language is known and every document is rejected.
    """
    found = free_name(docs, "language_found")
    language = predicted(docs.sparkSession, train(labelled), F.col("text"))
    return docs.withColumn(found, language).where(F.col(found)["lang"] != UNDETERMINED).drop(found)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    learned = learned_from("doc_id", 3, 1)
    found = predicted(spark, train(docs.where(learned)), F.col("text"))
    return docs.select("doc_id", (~learned).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
