"""Line parsers against hand-built lines, including malformed ones."""

import csv
import io
import json
import re

from reviewlens.sources import lines

# Made-up export lines for the test, covering every validity rule.
RATING_LINES = [
    "userIntId,busninessIntId,stars",
    "1,2,4",
    "1,3,4.0",
    "1,3,5",
    "2,7,3.5,extra,fields",
    " 3,4,5",
    "3, 4,5",
    "3,4 ,5",
    "3,,5",
    "3;4;5",
    "a,4,5",
    "",
    "4,5,5.",
    "2147483647,1,1",
    "2147483648,1,1",
    "0005,0007,2",
    "5,6",
    None,
]


def brute_ratings(items):
    out = []
    for seq, line in items:
        if line is None:
            continue
        f = line.split(",")
        if len(f) < 3:
            continue
        if re.fullmatch(r"[0-9]+", f[0]) and re.fullmatch(r"[0-9]+", f[1]) and re.fullmatch(r"[0-9]+(\.[0-9]+)?", f[2]):
            if int(f[0]) <= 2**31 - 1 and int(f[1]) <= 2**31 - 1:
                out.append((seq, int(f[0]), int(f[1]), float(f[2])))
    return sorted(out)


def test_rating_lines(spark):
    data = list(enumerate(RATING_LINES))
    df = spark.createDataFrame(data, "seq long, line string")
    parsed = lines.parse_rating_lines(df)
    got = sorted(tuple(r) for r in parsed.rows.collect())
    assert got == brute_ratings(data)
    assert parsed.rows.count() + parsed.quarantine.count() == len(data)
    first = {(r["user"], r["item"]): r["rating"] for r in lines.first_line_per_pair(parsed.rows).collect()}
    assert first[(1, 3)] == 4.0  # the lowest seq wins over the later 5


LABEL_LINES = [
    "1,Grand Cleaners",
    '2,"Elpomar Z., Nails & Spa"',
    '3,"Le Petit ""Quati"" Bakery"',
    "4,  Spaced Name  ",
    "5,1234",
    "6,Café Québécois,third",
    '7,"unbalanced',
    "x,Name",
    "8",
    "1,Later Name",
    "9,",
    '"10",Quoted Id',
    "99999999999,Too Big",
]


def test_label_lines(spark):
    data = list(enumerate(LABEL_LINES))
    df = spark.createDataFrame(data, "seq long, line string")
    parsed = lines.parse_label_lines(df)
    expected = []
    for seq, line in data:
        try:
            records = list(csv.reader(io.StringIO(line), strict=True))
        except csv.Error:
            continue
        if len(records) != 1 or len(records[0]) < 2:
            continue
        f = records[0]
        if re.fullmatch(r"[0-9]+", f[0]) and int(f[0]) <= 2**31 - 1:
            expected.append((seq, int(f[0]), f[1]))
    assert sorted(tuple(r) for r in parsed.rows.collect()) == sorted(expected)
    labels = {r["item"]: r["name"] for r in lines.first_label_per_item(parsed.rows).collect()}
    assert labels[1] == "Grand Cleaners"
    assert labels[2] == "Elpomar Z., Nails & Spa"
    assert labels[3] == 'Le Petit "Quati" Bakery'
    assert labels[4] == "  Spaced Name  "
    assert labels[6] == "Café Québécois"
    assert 7 not in labels


def test_business_lines(spark):
    # Made-up feed lines for the test.
    good = {"business_id": "b1", "name": "Café", "stars": 4, "review_count": 3, "is_open": 1,
            "categories": ["A", "A"], "source": "import-2016", "chain": "Royal"}
    data = [
        (1, json.dumps(good)),
        (2, json.dumps(good, ensure_ascii=False)),
        (3, '{"business_id": "b2", "stars": "4.5"}'),
        (4, '{"business_id": "b3", "review_count": 3.5}'),
        (5, '{"name": "no id"}'),
        (6, '{"business_id": ""}'),
        (7, '{"business_id": "b4", "name": "trunc'),
        (8, "   "),
        (9, ""),
        (10, "[1, 2]"),
        (11, '{"business_id": "b5", "hours": ["Mon 9:00-17:00", 7]}'),
        (12, '{"business_id": "b6", "latitude": 45, "longitude": -73.5, "attributes": null}'),
        (13, '{"business_id": "b7", "review_count": 3000000000}'),
    ]
    df = spark.createDataFrame(data, "seq long, line string")
    parsed = lines.parse_business_lines(df)
    valid = {r["seq"]: r for r in parsed.rows.collect()}
    assert sorted(valid) == [1, 2, 12]
    assert valid[1]["name"] == "Café" and valid[2]["name"] == "Café"
    assert valid[1]["stars"] == 4.0 and valid[1]["categories"] == ["A", "A"]
    assert valid[1]["extras"] == {"source": "import-2016", "chain": "Royal"}
    assert valid[12]["extras"] is None and valid[12]["latitude"] == 45.0 and valid[12]["attributes"] is None
    bad = {r["seq"]: r["reason"] for r in parsed.quarantine.collect()}
    assert sorted(bad) == [3, 4, 5, 6, 7, 10, 11, 13]
    assert "stars" in bad[3] and bad[7] == "malformed JSON"
    counts = {r["outcome"]: r["n"] for r in lines.line_counts(df, parsed).collect()}
    assert counts == {"valid": 3, "skipped": 2, "quarantined": 8}


def _random_lines(rng, n, alphabet, max_len):
    return [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len)))) for i in range(n)]


def test_rating_lines_fuzz(spark):
    import random

    rng = random.Random(5)
    # Random made-up lines over an alphabet that hits every rule: digits, separators, points, spaces.
    data = _random_lines(rng, 3000, "0123456789,,,.. ;a", 12)
    data += [(10_000 + i, f"{rng.randint(0, 3_000_000_000)},{rng.randint(0, 99)},{rng.randint(1, 5)}") for i in range(300)]
    df = spark.createDataFrame(data, "seq long, line string")
    got = sorted(tuple(r) for r in lines.parse_rating_lines(df).rows.collect())
    assert got == brute_ratings(data)


def test_label_lines_fuzz(spark):
    import random

    rng = random.Random(9)
    # Random made-up label lines: ids, commas, quotes (single and doubled), spaces and letters.
    pieces = ["1", "23", ",", ",", '"', '""', " ", "a", "é", "Bo"]
    data = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 8)))) for i in range(3000)]
    df = spark.createDataFrame(data, "seq long, line string")
    expected = []
    for seq, line in data:
        fields = _rfc_fields(line)
        if fields is None or len(fields) < 2:
            continue
        if re.fullmatch(r"[0-9]+", fields[0]) and int(fields[0]) <= 2**31 - 1:
            expected.append((seq, int(fields[0]), fields[1]))
    got = sorted(tuple(r) for r in lines.parse_label_lines(df).rows.collect())
    assert got == sorted(expected)


def _rfc_fields(line):
    """The first two fields of a CSV record by the quoting rules (a quote only opens a field).

    Fields after the second are ignored, whatever they hold; None when the first two are malformed.
    """
    fields, i, n = [], 0, len(line)
    while len(fields) < 2:
        if i < n and line[i] == '"':
            i += 1
            value = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                value.append(line[i])
                i += 1
            fields.append("".join(value))
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
    return fields


def test_text_behind_a_json_object_is_malformed(spark):
    # Made-up lines for the test.
    good = '{"business_id": "a", "name": "}] x"}'
    bad = [good + tail for tail in (" trailing", "}", "]", "{}", ",{}", ', "b": 1', "]}")]
    frame = spark.createDataFrame([(0, good), (1, good + "  ")] + [(i + 2, b) for i, b in enumerate(bad)], "seq long, line string")
    parsed = lines.parse_business_lines(frame)
    assert {r["seq"] for r in parsed.rows.collect()} == {0, 1}
    assert {r["reason"] for r in parsed.quarantine.collect()} == {"malformed JSON"}


def test_long_names_and_line_ends(spark):
    # Made-up lines for the test.
    name = 'long ""quoted"", ' * 60_000
    labels = spark.createDataFrame([(1, f'7,"{name}"')], "seq long, line string")
    assert lines.parse_label_lines(labels).rows.first()["name"] == name.replace('""', '"')
    ratings = spark.createDataFrame([(1, "1,2,3"), (2, "1,2,3\r"), (3, "1,2,3\n"), (4, "1,2,3,x\ny")], "seq long, line string")
    assert {r["seq"] for r in lines.parse_rating_lines(ratings).rows.collect()} == {1, 4}


def test_city_key_ignores_separate_accent_marks(spark):
    from pyspark.sql import functions as F

    from reviewlens.functions.text import fold_city

    frame = spark.createDataFrame([("Montre\u0301al ",), ("MONTR\u00c9AL",)], "city string")
    assert {r[0] for r in frame.select(fold_city(F.col("city"))).collect()} == {"montreal"}
