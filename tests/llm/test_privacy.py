"""Pattern matches against plain regular expressions, and names that are tied to one number."""

import re

import numpy as np

from quarry.llm import privacy

# All names, addresses and numbers here are made up for the tests.


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """Every kind by its whole pattern, from left to right."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, fits) in enumerate(rules) for m in re.finditer(pattern, text) if fits(m))


def test_spans_equal_the_patterns_on_random_texts():
    rng = np.random.default_rng(5)
    parts = ["@", ".", "-", " ", "+", "a", "b.c", "1", "25", "255", "256", "0", "4111111111111111", "(", ")", "é", "😀", "x@y.z", "1.2.3.4", "+1 555 0107788", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        assert privacy.personal_spans(text) == plain_spans(text), text


def test_a_name_tied_to_one_number_becomes_its_holder(spark):
    number, filler = "+1 555 010 7788", "we met and talked about the garden and the weather for a long while today"
    tied = [f"Day {i} {filler[: 20 + 9 * i]} with Quillon. {filler} Call {number} later" for i in range(6)]
    others = [f"{filler} call later day with number {i}" for i in range(20)] + [f"Call +1 555 020 {i:04d} with care" for i in range(8)]
    copies = ["Only Brindle has 10.1.2.3 here"] * 9
    alone = ["Quillon went out alone"]
    docs = spark.createDataFrame(list(enumerate([*tied, *others, *copies, *alone, None, ""])), "doc_id long, text string").repartition(4)
    out = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    for i, text in enumerate(tied):
        assert out[i] == text.replace("Quillon", "<holder>").replace(number, "<phone>")
    assert [out[i] for i in range(6, 26)] == others[:20]
    assert out[34] == "Only Brindle has <ip> here" and out[43] == alone[0] and out[44] is None and out[45] == ""
