from tessera.llm.quality_rules import RULES, TextView, apply_quality_rules, order_rules

CLEAN = "Every morning the baker opens her small shop and sells warm bread to people who walk past it on their way to work."


def slow_repeat_words(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(covered)


def test_figures():
    text = "a b c d e x a b c d e\n\n#one &two\n#one &two\n  \nété"
    view = TextView(text.encode())
    words = text.split()
    assert view.n_words == len(words)
    assert view.word_chars == sum(map(len, words))
    assert (view.n_symbols, view.n_dup_lines) == (4, 1)
    for words in (list("aaaaaaa"), list("abcdeabcde"), list("abcdefabcde"), list("abcabcabcab"), list("abcd"), []):
        assert TextView(" ".join(words).encode()).n_repeat_words == slow_repeat_words(words)


def test_verdicts_do_not_depend_on_order(spark):
    rows = [(1, CLEAN, "x"), (2, "too short", None), (3, "spam spam spam egg " * 30, None), (4, None, None), (5, "", None),
            (6, CLEAN.replace(" ", "### "), None), (7, CLEAN.upper(), None), (7, CLEAN.upper(), None), (None, CLEAN * 2000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = apply_quality_rules(docs, measures=("n_words",), carry=("doc_id", "kept")).collect()
    turned = apply_quality_rules(docs, rules=RULES[::-1]).collect()
    assert sorted(r.doc_id for r in got if r.kept) == [1]
    assert sorted((str(r.doc_id), r.kept) for r in got) == sorted((str(r.doc_id), r.kept) for r in turned)
    assert {r.failed_rule for r in got if r.doc_id in (2, 4, 5)} <= {"too_few_words", "odd_word_length"}
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_order_puts_rejecting_rules_first(spark):
    docs = spark.createDataFrame([(i, CLEAN.replace(" ", "### ")) for i in range(300)], "doc_id long, text string")
    assert order_rules(docs)[0].name == "many_symbols"
