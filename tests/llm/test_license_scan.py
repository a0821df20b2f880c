import random
import re

import pytest

from tessera.llm.license_scan import HINT, PHRASES, license_job, scan_licenses
from tessera.llm.license_signatures import SIGNATURES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_phrases(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_signatures_are_well_formed():
    rules = [line.split(" ", 3) for line in SIGNATURES.strip().splitlines()]
    assert len(rules) > 200 and {r[1] for r in rules} == {"1", "2", "3"}
    for label, _, keyword, pattern in rules:
        re.compile(pattern)
        assert re.search(r"(?<![a-z0-9])" + keyword + r"(?![a-z0-9])", pattern) or keyword in pattern, (label, pattern)
    assert {r[3] for r in rules} >= set(PHRASES)


def test_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    pool = ["MIT", "License", "apache", "general public", "x,", "mit-license", "é", "GENERAL\nPUBLIC", "licenses", "Kelvin K", "- "]
    texts = [None, "", "MIT License", "mit license mit license general public license"] + [" ".join(rng.choices(pool, k=12)) for _ in range(200)]
    texts.append("word " * 50000 + "MIT license " * 500)
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in license_job(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        n, places = slow_phrases(text)
        starts = [p for p, _ in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(starts, default=None), max(starts, default=None)), text
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0 (the License)", {"apache-2.0"}),
    ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("GNU Lesser General Public License version 2.1", {"lgpl-2.1"}),
    ("see the Mozilla Public License. Also CC BY-NC-SA 4.0", {"mpl", "cc-by-nc-sa"}),
    ("we license nothing here", set())])
def test_covered_detections_go(spark, text, labels):
    row = scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert {d.label for d in row.detections or []} == labels


def matches(items):
    """Strings that a parsed expression matches: each way through its groups, one character for each range."""
    out = [""]
    for op, arg in items:
        part = {"LITERAL": lambda: [chr(arg)], "ANY": lambda: ["x"], "SUBPATTERN": lambda: matches(arg[3]),
                "IN": lambda: [chr(c if str(kind) == "LITERAL" else c[0]) for kind, c in arg],
                "BRANCH": lambda: [s for branch in arg[1] for s in matches(branch)],
                "MAX_REPEAT": lambda: [""] * (arg[0] == 0) + matches(arg[2])}[str(op)]()
        out = [a + b for a in out for b in part]
    return out


def test_every_match_holds_its_keyword_and_passes_the_hint():
    hint = re.compile(HINT)
    for line in SIGNATURES.strip().splitlines():
        keyword, pattern = line.split(" ", 3)[2:]
        for text in matches(re._parser.parse(pattern)):
            if "  " not in f" {text} ":  # words stand one space apart
                assert keyword in text.split() and hint.search(text), (line, text)


@pytest.mark.parametrize("text, label", [
    ("LGPL3", "lgpl-3.0"), ("AGPL3 or later", "agpl-3.0"), ("LGPL2.1", "lgpl-2.1"), ("EPL1.0", "epl-1.0"), ("EPL2.0", "epl-2.0"), ("EUPL1.2", "eupl"),
    ("MPL1.1", "mpl-1.1"), ("MPL2.0", "mpl-2.0"), ("for noncommercial use only", "noncommercial"), ("PNG reference library license", "libpng"),
    ("the modified BSD license", "bsd-3-clause")])
def test_variants_of_names(spark, text, label):
    row = scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert [d.label for d in row.detections] == [label]


def test_every_signature_passes_the_hint():
    hint = re.compile(HINT)
    for line in SIGNATURES.strip().splitlines():
        pattern = line.split(" ", 3)[3]
        shortest = re.sub(r"\([^()]*(\([^()]*\)[^()]*)*\)\?", "", pattern)
        shortest = re.sub(r"\[(.)[^\]]*\]\*?", r"\1", re.sub(r"\(([^()|]*)[^()]*\)", r"\1", shortest)).replace(" ?", "").replace("?", "")
        assert hint.search(shortest), (line, shortest)


def test_plan_stays_native(spark):
    plan = scan_licenses(spark.createDataFrame([("x",)], "text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_names_joined_by_underscores(spark):
    texts = ["see CC_BY_SA_4.0 here", "see CC-BY-SA-4.0 here", "account access"]
    labels = [{d.label for d in r.detections or []} for r in scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert labels[0] == labels[1] != set() and labels[2] == set()


def test_very_many_places(spark):
    found = scan_licenses(spark.createDataFrame([("MIT license, " * 50_000,)], "text string"))
    row = found.selectExpr("size(phrases) n", "size(detections) d", "phrases[49999].first at", "detections[49999].until until").first()
    assert tuple(row) == (50_000, 50_000, 99_998, 100_000)
