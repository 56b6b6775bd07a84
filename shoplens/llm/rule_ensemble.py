"""Text quality by a sparse ensemble of rules over text statistics.

A small forest of shallow trees is grown on labelled texts.  Every path from
a root to a node is a rule: a conjunction of comparisons such as "upper-case
share above 0.4 and repeated words above 0.3".  A logistic regression with a
lasso penalty weighs the rules and drops most of them.  What is left is compiled into one
Spark column expression over the statistics, so scoring needs no model object.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import byte_blocks

STATISTICS = ["log_words", "word_length", "longest_word", "upper", "digits", "marks", "shouts",
              "bars", "other_signs", "non_ascii", "spaces", "distinct_words", "distinct_lines",
              "top_word", "line_words"]
# The forest and the lasso see at most this many labelled texts, chosen by hash.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 24, 3, 0.002
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one whole text; shares are of its bytes or words, 0 if it has none."""
    data = (text or "").encode()
    kinds, words, size, total, longest = np.zeros(256, np.int64), {}, 0, 0, 0
    for block in byte_blocks(data):
        kinds += np.bincount(np.frombuffer(block, np.uint8), minlength=256)
        found = block.lower().split()
        total += len(found)
        size += sum(map(len, found))
        longest = max(longest, max(map(len, found), default=0))
        for word in found:
            words[word] = words.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars, count = max(1, len(data)), max(1, total)

    def share(signs: bytes) -> float:
        return float(kinds[list(signs)].sum()) / chars

    return [float(np.log1p(total)), size / count, float(np.log1p(longest)),
            float(kinds[65:91].sum()) / max(1, kinds[65:91].sum() + kinds[97:123].sum()),
            share(b"0123456789"), share(b".,;:?'\"()-"), share(b"!"), share(b"|"),
            share(b"#$%&*+/<=>@[\\]^_`{}~"), float(kinds[128:].sum()) / chars,
            share(b" \t\n\r\x0b\x0c"), len(words) / count, len(set(lines)) / max(1, len(lines)),
            max(words.values(), default=0) / count, float(np.log1p(total / max(1, len(lines))))]


def statistics(text: Column) -> Column:
    """The ``STATISTICS`` of a text as an array column."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return measured(text)


def tree_rules(described: str, names: list[str]) -> set[Rule]:
    """All paths from the roots to inner nodes and leaves, read from a forest's description."""
    rules, path = set(), []
    for line in described.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [(at, test) for at, test in path if at < depth]
            path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted({test for _, test in path})))
        elif "Tree" in line:
            path = []
    return rules


def holds(rule: Rule, values: Column | None = None) -> Column:
    """1.0 where all comparisons of a rule hold, else 0.0.

    Reads columns named as the ``STATISTICS``, or the array ``values`` of them.
    """
    def value(name: str) -> Column:
        return F.col(name) if values is None else values[STATISTICS.index(name)]

    tests = [value(name) > limit if above else value(name) <= limit for name, above, limit in rule]
    return F.when(reduce(and_, tests), 1.0).otherwise(0.0)


def fitted_rules(labelled: DataFrame, rows: int = TRAINING_ROWS,
                 seed: int = 11) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules for ``label`` (0 or 1) over the ``STATISTICS``.

    With labels of one kind only there are no rules, and the intercept
    gives the smoothed share of ones; without labels it is 0.
    """
    sample = (labelled.where(F.col("label").isin(0, 1)).select("label", *STATISTICS)
              .orderBy(F.xxhash64(*STATISTICS), "label").limit(rows).cache())
    ones, count = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    if ones in (0, count):
        return float(np.log((ones + 0.5) / (count - ones + 0.5))), []
    grown = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=seed,
                                   minInstancesPerNode=5, subsamplingRate=0.7).fit(
        sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted(tree_rules(grown.toDebugString, STATISTICS))
    if not rules:
        return float(np.log(ones / (count - ones))), []
    marked = sample.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features"))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=PENALTY,
                               maxIter=60).fit(marked)
    sample.unpersist()
    return lasso.intercept, [(float(w), r) for w, r in zip(lasso.coefficients, rules, strict=True)
                             if w]


def rule_score(intercept: float, rules: list[tuple[float, Rule]],
               values: Column | None = None) -> Column:
    """Probability of label 1 as a column expression over the statistics, as for ``holds``."""
    total = reduce(lambda so_far, rule: so_far + F.lit(rule[0]) * holds(rule[1], values), rules,
                   F.lit(intercept))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
