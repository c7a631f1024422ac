import re
from itertools import permutations

from lakeloom.llm.filter_audit import audit_filters

DOCS = "doc_id bigint, text string, source string, part string"


def failures(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return {name for name, failed in tests.items() if failed}


def test_equals_running_the_filters_in_every_order(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long, long, long + " 100%", "A B C", "", None, "a b " * 60, "same word " * 40, "é" * 30 + " X", long.upper(), long + "\x0b\x0cend", "tail |", "tail |", long]
    docs = [(i, text, ["web", "", None, "books"][i * 7 % 4], "clash") for i, text in enumerate(texts * 3)]
    docs += [(5, "A B C", "web", ""), (None, long, "web", "")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 40, 3)] + [(3, 1, 1), (3, 0, 0), (999, 1, 1), (6, None, None)]
    found = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()

    good, toxic = ({i for i, *marks in labels if marks[n] == 1} for n in (0, 1))
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    expected = set()
    for part in {source or "" for _, _, source, _ in docs}:
        rows = [(i, failures(text or "") | ({"E"} if i is not None and i > first[text or ""] else set())) for i, text, source, _ in docs if (source or "") == part]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                shapley[name] += len(gone)
                redundant = sum(name in x[1] for x in rows) - len(gone)
                alone = sum(x[1] == {name} for x in rows)
                steps.append(("".join(order), step, len(left), len(gone), redundant, alone, sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)))
        expected |= {(part, *x, shapley[x[0][x[1] - 1]]) for x in steps}
    assert len(found) == len(expected) == 3 * 600
    assert set(map(tuple, found)) == expected


def test_an_empty_table_has_no_parts(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
