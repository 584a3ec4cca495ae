"""Tell random strings from ordinary identifiers by two character Markov models. Only built-in functions are used."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from reelstar.llm.arrays import let

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CLASSES)
# State 0 is the start of a string or a character outside the alphabet. It is a class of its own.
_STATES = 1 + len(ALPHABET)
_CLASS_OF = ["^", *(members for members in _CLASSES for _ in members)]
# The share of each probability that goes by character class, so that unseen words still look like words.
_CLASS_SHARE = 0.3
# The alphabets that keys are commonly written in: hex in both cases, base32, base36, base62 and both base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Generated passwords may have letters only. They take far more characters to tell from words.
LETTER_ALPHABETS = (string.ascii_lowercase, string.ascii_letters)
# Words that identifiers are often made of. They join every sample, so that even a tiny corpus teaches what words are.
_COMMON_WORDS = """
    get set add remove create update delete read write open close start stop load save find check build copy merge
    name value type size count index number length offset limit version status result error message event option
    file folder path table column record field buffer stream queue cache block batch window view image format
    user account group client server service request response session network address database query config default
    manager handler builder provider context object function module package global local public private internal
"""


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of successive characters, the log of its probability in random over that in ordinary strings."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio of the whole string: above 0 where random is likelier. Null for a null string."""
        # One string that the optimizer folds into an array, rather than thousands of separate literals.
        table = split(
            lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        total = aggregate(
            _transitions(token),
            lit(0.0),
            lambda so_far, step: so_far + get(table, step),
        )
        return when(token == "", 0.0).otherwise(total)


def train_randomness(
    samples: DataFrame, *, text_column: str = "sample", label_column: str = "is_random"
) -> RandomnessModel:
    """Count the character transitions of all labelled samples. Only the two tables of counts leave the cluster.

    Rows with a null label or no text are ignored. A class without samples gets a model that knows nothing, and
    with no samples at all every string scores 0.
    """
    labelled = samples.select(
        col(label_column).cast("boolean").alias("label"), col(text_column).alias("text")
    )
    step = explode(_transitions(col("text"))).alias("step")
    steps = labelled.where("label IS NOT NULL AND text <> ''").select("label", step)
    counts = {True: Counter(), False: Counter()}
    for label, number, count in steps.groupBy("label", "step").count().collect():
        counts[label][divmod(number, _STATES)] = count
    pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(math.log(random / ordinary) for random, ordinary in pairs)
    )


def samples_from_corpus(
    docs: DataFrame,
    *,
    text_column: str = "text",
    max_texts: int = 400,
    keys_per_alphabet: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Labelled samples (``sample``, ``is_random``) for a corpus that comes without any.

    Ordinary identifiers are made from a few common words and from all words of at most ``max_texts`` different
    texts, those with the least seeded hash, so that the model knows the corpus's languages. Random strings are
    drawn from ``KEY_ALPHABETS`` and ``LETTER_ALPHABETS``.
    """
    texts = docs.select(col(text_column).cast("string").alias("text")).where(
        "text <> ''"
    )
    drawn = texts.withColumn("draw", xxhash64(lit(seed), "text"))
    chosen = drawn.select("draw").distinct().orderBy("draw").limit(max_texts)
    sample = drawn.join(broadcast(chosen), "draw").select("text").distinct()
    common = docs.sparkSession.range(1, numPartitions=1).select(
        lit(_COMMON_WORDS).alias("text")
    )
    styles = _naming_styles(col("phrase"))
    picked = pmod(F.hash(lit(seed), "phrase"), lit(len(styles))) + 1
    in_one_style = _extract_phrases(sample).select(elt(picked, *styles))
    in_all_styles = _extract_phrases(common).select(explode(array(*styles)))
    ordinary = (
        in_one_style.union(in_all_styles)
        .toDF("sample")
        .withColumn("is_random", lit(False))
    )

    def character(place: Column) -> Column:
        choice = pmod(F.hash(lit(seed), "id", "alphabet", place), length("alphabet"))
        return substr("alphabet", choice + 1, lit(1))

    alphabets = lit([*KEY_ALPHABETS, *LETTER_ALPHABETS])
    keys = docs.sparkSession.range(keys_per_alphabet).withColumn(
        "alphabet", explode(alphabets)
    )
    key = array_join(transform(sequence(lit(1), lit(32)), character), "")
    return ordinary.unionByName(
        keys.select(key.alias("sample"), lit(True).alias("is_random"))
    )


def _extract_phrases(texts: DataFrame) -> DataFrame:
    three_words = r"[A-Za-z]++(?:[^A-Za-z0-9]++[A-Za-z]++){0,2}"
    return texts.select(
        explode(regexp_extract_all("text", lit(three_words), 0)).alias("phrase")
    )


def _naming_styles(phrase: Column) -> list[Column]:
    """The phrase as an identifier of each style, some with a number in them."""
    words = regexp_replace(lower(phrase), "[^a-z]+", " ")
    title = replace(initcap(words), lit(" "))
    number = pmod(F.hash(phrase), lit(100_000)).cast("string")
    snake, kebab, path, plain = (
        replace(words, lit(" "), lit(joint)) for joint in ("_", "-", "/", "")
    )
    camel = overlay(title, left(words, lit(1)), 1)
    styles = [snake, kebab, path, plain, camel, title, upper(snake)]
    styles += [
        concat(camel, number),
        concat_ws("_", snake, number),
        concat_ws("-", kebab, number, number),
    ]
    styles += [
        concat_ws("/", path, number, kebab),
        concat(lit("--"), kebab),
        concat(lit("__"), snake),
    ]
    return [*styles, concat(lit("//"), path)]


def _transitions(text: Column) -> Column:
    """For each character, its state and the one before it as a single number."""
    states = transform(
        split(text, ""), lambda character: position(character, lit(ALPHABET))
    )

    def paired(own: Column) -> Column:
        return transform(
            own, lambda state, at: coalesce(get(own, at - 1), lit(0)) * _STATES + state
        )

    return let(states, paired)


def _transition_probabilities(counts: Counter[tuple[int, int]]) -> list[float]:
    """P(state | previous state) for all pairs, mixed from the smoothed counts by character and by class."""
    leaving = Counter()
    class_counts = Counter()
    class_leaving = Counter()
    for (before, after), count in counts.items():
        leaving[before] += count
        class_counts[_CLASS_OF[before], _CLASS_OF[after]] += count
        class_leaving[_CLASS_OF[before]] += count

    def probability(before: int, after: int) -> float:
        source = _CLASS_OF[before]
        target = _CLASS_OF[after]
        by_class = (
            (class_counts[source, target] + len(target))
            / (class_leaving[source] + _STATES)
            / len(target)
        )
        by_character = (counts[before, after] + _STATES * by_class) / (
            leaving[before] + _STATES
        )
        return _CLASS_SHARE * by_class + (1 - _CLASS_SHARE) * by_character

    return [
        probability(before, after)
        for before in range(_STATES)
        for after in range(_STATES)
    ]
