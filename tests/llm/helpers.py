"""Small made-up documents with every odd row that the jobs must bear."""

import random

WORDS = [a + b for a in "ka lo mi ne pu ra si to".split() for b in "bel dor fin gan hul".split()]


def text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [
    (1, text(1, 120)), (2, text(1, 120)), (3, text(1, 120).replace(" ", "\n ", 3)), (4, None), (5, ""), (6, " \t"),
    (7, text(2, 20_000)), (8, text(3, 60)), (8, text(3, 60)), (None, text(4, 40)), (9, "Kabel ééé 漢字"),
    (10, text(5, 100) + " end"), (11, text(5, 100) + " stop"), (12, "one two")]


def documents(spark, rows=ODD):
    """Documents with columns whose names some jobs use inside."""
    return spark.createDataFrame(
        [(i, t, None if i == 9 else f"s{(i or 0) % 3}", 7, "x") for i, t in rows],
        "doc_id long, text string, source string, score int, class string")
