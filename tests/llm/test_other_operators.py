import datetime as dt
import gzip
import random
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import dated_url_lists as urls
from kestrel.llm import ordinal_grades as grades
from kestrel.llm import repeated_spans as spans
from kestrel.llm import web_archives as archives
from kestrel.llm import whole_conversations as chats


def test_grades_hold_out(docs_of):
    rng = random.Random(1)
    usual = [f"word{i}" for i in range(300)]

    def text(grade):
        words = [rng.choice(usual) for _ in range(rng.randrange(30, 200))]
        if grade == 0:
            words[rng.randrange(len(words))] = rng.choice(["vile", "hateful"])  # invented marks of harmful text
        return " ".join(w + "###" if grade == 1 else w for w in words)

    rows = [(i, i % 3, text(i % 3)) for i in range(900)]
    model = grades.fit([grades.text_features(t) for _, _, t in rows[:600]], np.array([g for _, g, _ in rows[:600]]))
    assert (np.diff(model.thresholds) > 0).all()
    found = {r["doc_id"]: r["grading"] for r in grades.graded(docs_of([(i, t) for i, _, t in rows[600:]]), model).collect()}
    right = sum(round(found[i]["expected_grade"]) == g for i, g, _ in rows[600:])
    assert right >= 285


def test_grades_of_odd_rows(odd_docs):
    model = grades.fit_on(odd_docs.withColumn("grade", F.lit(1)))
    assert grades.graded(odd_docs, model).count() == 10
    assert not grades.fit_on(odd_docs.limit(0).withColumn("grade", F.lit(1))).weights.any()


@pytest.mark.parametrize("block", [1024, 3])
def test_only_maximal_conversations_stay(spark, block):
    # Invented chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "sure"), ("user", "bye"), ("assistant", "bye"), ("user", "again")]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk[:6], 5: talk, 6: [talk[1], talk[0]], 7: talk[:2] + [("user", "other")], 8: [("user", None)], 9: talk[:3]}
    rows = [(c, t, *x) for c, turns in logs.items() for t, x in enumerate(turns)] + [(2, 0, "user", "hi"), (None, 0, "user", "lost")]
    found = chats.rendered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), block).collect()
    assert {r["conv_id"] for r in found} == {3, 6, 7, 8}
    whole = "".join(r["chat"] for r in sorted(found, key=lambda r: r["part"]) if r["conv_id"] == 3)
    assert whole == "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in talk)


def test_lists_as_of_the_fetch(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rng = random.Random(1)
    events = {(rng.choice("ab"), rng.choice(["x.org", "a.x.org", "y.com", "org"]), day(rng.randrange(500))): rng.random() < 0.6 for _ in range(60)}
    entries = spark.createDataFrame([(*k, v) for k, v in events.items()] + [("a", None, day(1), True), ("a", "x.org", None, True)], "list string, host string, day date, listed boolean")
    rows = [(i, f"https://u@{rng.choice(['x.org', 'B.a.X.org', 'y.com.', 'z.net'])}:80/p?q", dt.datetime.combine(day(rng.randrange(520)), dt.time(13))) for i in range(300)]
    captures = spark.createDataFrame([*rows, (900, None, rows[0][2]), (901, "https://x.org", None), (902, "no url", rows[0][2])], "page_id long, url string, fetched timestamp").withColumn("lists", F.lit(1))
    found = {r["page_id"]: r for r in urls.judged(captures, entries).collect()}
    assert len(found) == 303 and not any(found[i]["blocked"] for i in (900, 901, 902))
    for i, url, at in rows:
        host = url.split("@")[1].split(":")[0].lower().rstrip(".")
        want = set()
        for name in "ab":
            for domain in {host.split(".", k)[-1] for k in range(host.count(".") + 1)}:
                past = [(d, on) for (n, h, d), on in events.items() if n == name and h == domain and d <= at.date()]
                if past and max(past)[1]:
                    want.add(name)
        assert set(found[i]["lists"]) == want and found[i]["blocked"] == bool(want), url
    assert urls.judged(captures.limit(0), entries).count() == 0


def test_verdicts_do_not_depend_on_the_session_time_zone(spark):
    entries = spark.createDataFrame([("a", "x.org", dt.date(2024, 5, 2), True)], "list string, host string, day date, listed boolean")
    captures = spark.createDataFrame([(1, "http://x.org", 1714690000 - 86400), (2, "http://x.org", 1714690000), (3, "http://" + "a." * 200 + "x.org", 1714690000)], "page_id long, url string, s long")
    captures = captures.select("page_id", "url", F.timestamp_seconds("s").alias("fetched"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert {r["page_id"]: r["blocked"] for r in urls.judged(captures, entries).collect()} == {1: False, 2: True, 3: False}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_different_conversations_never_render_alike(spark):
    # Invented turns that hold the markers themselves.
    talks = [
        [("user", "hi"), ("assistant", "yes")], [("user", "hi<|end|>\n<|assistant|>\nyes")], [("user", "hi<\\|end|>\n<|assistant|>\nyes")], [("user", "hi<\\\\|end|>\n<|assistant|>\nyes")],
        [("user|>\nhi", "you")], [("user", "hi|>\nyou")], [("user|\\>\nhi", "you")],
    ]
    rows = [(c, t, *x) for c, turns in enumerate(talks) for t, x in enumerate(turns)]
    found = [r["chat"] for r in chats.rendered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()]
    assert len(set(found)) == len(talks)
    assert "<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>\n" in found
    assert sum(c.count("<|end|>") for c in found) == len(rows)


def test_later_copies_of_a_passage_go(docs_of, odd_docs):
    rng = random.Random(1)
    sentence = lambda: " ".join("".join(rng.choice("abcdef") for _ in range(5)) for _ in range(8)) + ". "
    passage = "".join(sentence() for _ in range(5))
    own = {i: ("".join(sentence() for _ in range(4)), "".join(sentence() for _ in range(4))) for i in range(40)}
    rows = [(i, a + (passage.upper() if i % 2 else passage) + b if i >= 10 else a + b) for i, (a, b) in own.items()]
    found = {r["doc_id"]: r for r in spans.without_repeats(docs_of(rows)).collect()}
    assert all(found[i]["text"] == (t if i <= 10 else "".join(own[i])) for i, t in rows)
    assert all(found[i]["cut_sentences"] == (5 if i > 10 else 0) for i in found)
    odd = {r["doc_id"]: r for r in spans.without_repeats(odd_docs).collect()}
    assert odd[1]["text"] is None and odd[7]["text"] == "x" * 100_000 and odd[6]["text"].count("one") < 10
    assert spans.without_repeats(odd_docs.limit(0)).count() == 0


def test_sentence_runs_equal_a_search_of_all_earlier_ones(docs_of):
    rng = random.Random(9)
    pool = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(1, 9))) + "." for _ in range(7)]
    talks = {i: [rng.choice(pool) for _ in range(rng.randrange(12))] for i in range(90)}
    seen, want = set(), {}
    for i, said in talks.items():
        gone = set()
        for at in range(max(1, len(said) - 2) if said else 0):
            run = said[at:at + 3]
            if len(" ".join(run).split()) >= 12:
                if tuple(run) in seen:
                    gone.update(range(at, at + len(run)))
                seen.add(tuple(run))
        want[i] = [s for k, s in enumerate(said) if k not in gone]
    rows = [(i, " ".join(said)) for i, said in talks.items()]
    found = spans.without_repeats(docs_of(rows + rows[:5]), passage_words=10**6).collect()
    assert len(found) == 95 and sum(len(w) < len(talks[i]) for i, w in want.items()) > 20
    assert all(r["text"].split() == " ".join(want[r["doc_id"]]).split() for r in found)


def test_later_places_of_a_run_that_most_documents_share(spark):
    """Some places are listed twice."""
    rng = random.Random(11)
    places = [(rng.choice([7, 7, 7, 7, rng.randrange(500)]), rng.randrange(3000), rng.randrange(3)) for _ in range(6000)]
    firsts = {}
    for run, i, at in sorted(places):
        firsts.setdefault(run, (i, at))
    want = {(i, at, run) for run, i, at in places if firsts[run] != (i, at)}
    every = spark.createDataFrame(places, "run long, id long, at int").repartition(5)
    found = {(r["id"], s["at"], s["run"]) for r in spans._later_places(every).collect() for s in r["spans"]}
    assert found == want


def test_long_passages_go_wherever_they_start(docs_of):
    rng = random.Random(4)
    some = lambda n: ["".join(rng.choice("abcdef") for _ in range(6)) for _ in range(n)]
    shared, rows = some(400), []
    for i in range(60):
        at, n = rng.randrange(300), rng.choice([49, 50, 51, 90])
        rows.append((i, some(rng.randrange(1, 40)) + shared[at:at + n] + some(rng.randrange(1, 40))))
    middle = some(60)
    middle[20] += "."  # 50 words around one full stop, so without any whole sentence
    rows += [(100 + i, some(9) + middle[i:i + 50 + i] + some(9)) for i in range(3)]
    seen, want = set(), {}
    for i, words in rows:
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    found = {r["doc_id"]: r["text"].split() for r in spans.without_repeats(docs_of([(i, " ".join(w)) for i, w in rows])).collect()}
    assert found == want and sum(map(len, want.values())) < sum(len(w) for _, w in rows) - 500


def test_rows_without_an_id_are_documents_of_their_own(docs_of):
    text = "".join(f"Sentence {name} has a few words. " for name in ["one", "two", "three", "four"])
    lost = spans.without_repeats(docs_of([(None, text)] * 3 + [(None, None)])).collect()
    assert sorted(r["text"] for r in lost if r["text"] is not None) == ["", "", text] and len(lost) == 4
    found = spans.without_repeats(docs_of([(None, text), (8, text), (None, text)])).collect()
    assert {(r["doc_id"], r["text"]) for r in found} == {(8, text), (None, "")}


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 800
    rows = [(1, "http://a", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"), (5, "http://e", None), (6, "http://f", ""), (9, "http://g\r\nx: y", big), (None, "http://h", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    written = archives.write_archives(archives.with_revisits(pages), f"file://{tmp_path}/warc")
    found = {r["page_id"]: r for r in archives.read_records(written).collect()}
    assert len(found) == 8
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in (1, 2, 9, 3, 4)] == [("revisit", 9), ("revisit", 9), ("response", None), ("response", None), ("response", None)]
    assert found[1]["payload_digest"] == found[9]["payload_digest"] and found[1]["payload_bytes"] == 1600
    assert bytes(found[9]["payload"]).decode() == big and found[5]["payload_bytes"] == 0


def test_packages_made_elsewhere(spark, tmp_path):
    """Two WARC files under other names, one of them indexed, with records of a made-up crawler."""

    def foreign(kind, number, body, extra=""):
        http = kind in ("response", "revisit")
        block = (b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n" if http else b"") + body
        head = f"WARC/1.0\r\nwarc-type:{kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Target-URI: http://x/{number}\r\n{extra}"
        return f"{head}Content-Type: {'application/http; msgtype=response' if http else 'text/plain'}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    packed = [gzip.compress(foreign("response", i, random.Random(i).randbytes(size))) for i, size in enumerate((10, 3_000_000, 0))]
    plain = [foreign("warcinfo", 10, b"software: test"), foreign("response", 11, b"a\r\n\r\nb" * 2000), foreign("revisit", 12, b"", "WARC-Payload-Digest: sha256:ab\r\n")]
    index = "".join(f'x)/{i} 2025 {{"filename": "crawl-7.warc.gz", "offset": {sum(map(len, packed[:i]))}, "length": "{len(packed[i])}"}}\n' for i in (0, 1))
    for name, indexed in (("with", True), ("without", False)):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as z:
            z.writestr("archive/crawl-7.warc.gz", b"".join(packed))
            z.writestr("more/other.WARC", b"".join(plain) + plain[1][:500])
            z.writestr("datapackage.json", "{}")
            if indexed:
                z.writestr("indexes/a.cdx.gz", gzip.compress(('!meta {"format": "cdxj"}\n' + index).encode()))
        found = {r["record_id"]: r for r in archives.read_records(spark.createDataFrame([(str(tmp_path / f"{name}.zip"),)], "archive string")).collect()}
        assert set(found) == {f"<urn:uuid:{i}>" for i in ((0, 1, 10, 11, 12) if indexed else (0, 1, 2, 10, 11, 12))}
        assert bytes(found["<urn:uuid:1>"]["payload"]) == random.Random(1).randbytes(3_000_000)
        assert bytes(found["<urn:uuid:11>"]["payload"]) == b"a\r\n\r\nb" * 2000 and found["<urn:uuid:10>"]["payload_bytes"] == 14
        assert (found["<urn:uuid:12>"]["payload_digest"], found["<urn:uuid:12>"]["payload_bytes"], found["<urn:uuid:12>"]["page_id"]) == ("ab", None, None)


def test_archives_of_empty_and_repeated_pages(spark, tmp_path):
    big = "x" * 1000
    pages = spark.createDataFrame([(1, "http://[", big, 5, "d"), (2, "u", big, 5, "d"), (2, "u", big, 5, "d")], "page_id long, url string, html string, latest int, digest string")
    found = archives.read_records(archives.write_archives(archives.with_revisits(pages), str(tmp_path / "w"))).collect()
    assert sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in found) == [(1, "revisit", 2), (2, "response", None), (2, "response", None)]
    assert archives.read_records(archives.write_archives(archives.with_revisits(pages.limit(0)), str(tmp_path / "e"))).count() == 0


def test_directory_with_64_bit_fields(tmp_path, monkeypatch):
    """Limits lowered so that a small archive needs the long form."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("one", b"first member")
        z.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        z.writestr("two", b"the second member")
    with open(tmp_path / "a.zip", "rb") as file:
        inside = archives.members(file, (tmp_path / "a.zip").stat().st_size)
        assert set(inside) == {"one", "two"}
        file.seek(inside["two"][0])
        assert file.read(inside["two"][1]) == b"the second member"
