import glob
import math
import os

import pyarrow.parquet as pq

from tallyfit.plans import books_sql, life_sql, listings_sql
from tallyfit.plans import listings as L
from tallyfit.streaming import life as SL
from tallyfit.streaming import listings as SS
from tallyfit.streaming import words as SW
from tests.oracle import assert_matches, duck


def _chunks(table_path, parts):
    table = pq.read_table(table_path)
    size = math.ceil(table.num_rows / parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _land(chunks, folder, start):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{start + i:05d}.parquet"))


def _stream_in_two_runs(run, table_path, scratch, parts=6):
    """Land the first half of the files, run, land the rest, run again on the
    same checkpoint (a stop and restart)."""
    chunks = _chunks(table_path, parts)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _land(chunks[: parts // 2], src, 0)
    run(src, out, os.path.join(scratch, "ck"))
    first = sorted(glob.glob(os.path.join(out, "*", "epoch=*")))
    _land(chunks[parts // 2:], src, parts // 2)
    run(src, out, os.path.join(scratch, "ck"))
    return out, first


def test_word_counts_and_top_words_survive_restart(spark, odd, scratch):
    out, first = _stream_in_two_runs(
        lambda s, o, c: SW.run_word_count_stream(spark, s, o, c, top_k=40, max_files_per_trigger=1), f"{odd}/book_lines.parquet", scratch)
    epochs = glob.glob(os.path.join(out, "counts", "epoch=*"))
    assert len(epochs) == 6 and len(first) == 6  # 3 count batches and 3 top lists before the restart
    lines = os.path.join(scratch, "lines")
    os.makedirs(lines)
    os.symlink(f"{odd}/book_lines.parquet", os.path.join(lines, "book_lines.parquet"))
    assert_matches(SW.current_word_counts(spark, out), lines, books_sql.WORD_COUNTS)
    assert_matches(SW.current_top_words(spark, out).orderBy("rank"), lines, books_sql.TOP_WORDS, ordered=True)


def test_life_maxima_survive_restart(spark, odd, scratch):
    out, _ = _stream_in_two_runs(lambda s, o, c: SL.run_life_max_stream(spark, s, o, c, max_files_per_trigger=1),
                                 f"{odd}/life_lines.parquet", scratch)
    assert_matches(SL.current_life_max(spark, out), odd, life_sql.LIFE_EXPECTANCY_REPORT)
    assert_matches(SL.quarantined_lines(spark, out), odd, life_sql.LIFE_LINE_REJECTS)


def test_latest_merge_survives_restart(spark, odd, scratch):
    out, _ = _stream_in_two_runs(lambda s, o, c: SS.run_latest_merge_stream(spark, s, o, c, max_files_per_trigger=1),
                                 f"{odd}/listings.parquet", scratch)
    sql = f"SELECT * EXCLUDE (snapshots) FROM ({listings_sql.LISTING_LATEST_SNAPSHOT})"
    assert_matches(SS.current_latest(spark, out), odd, sql)


def test_late_row_never_replaces_newer(spark, scratch):
    import datetime as dt

    from tallyfit.sources.tables import LISTING_COLUMN_NAMES, LISTING_SCHEMA
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "out", "ck"))

    def land(ts, price):
        # A made-up listing snapshot: only the key, the scrape time and the price are set.
        values = {c: None for c in LISTING_COLUMN_NAMES}
        values.update(listing_id=7, last_scraped=ts, price=price)
        row = tuple(values[c] for c in LISTING_COLUMN_NAMES)
        spark.createDataFrame([row], LISTING_SCHEMA).write.mode("append").parquet(src)

    land(dt.datetime(2019, 5, 1), 100.0)
    SS.run_latest_merge_stream(spark, src, out, ck, max_files_per_trigger=1)
    land(dt.datetime(2019, 4, 1), 50.0)  # arrives later but was scraped earlier
    SS.run_latest_merge_stream(spark, src, out, ck, max_files_per_trigger=1)
    got = SS.current_latest(spark, out).collect()
    assert [(r.listing_id, r.last_scraped, r.price) for r in got] == [(7, dt.datetime(2019, 5, 1), 100.0)]


def test_scoring_stream_matches_saved_model(spark, odd, scratch):
    model_dir = os.path.join(scratch, "model")
    L.listing_price_model(spark, odd, model_dir=model_dir)
    model = L.load_price_model(model_dir)
    out, _ = _stream_in_two_runs(lambda s, o, c: SS.run_scoring_stream(spark, model, s, o, c, max_files_per_trigger=1),
                                 f"{odd}/listings.parquet", os.path.join(scratch, "run"))
    scored = SS.scored_rows(spark, out)
    n = len(duck(odd, "SELECT 1 FROM listings")[1])
    assert scored.count() == n
    batch = {r.listing_id: r.prediction for r in L.listing_saved_model_scoring(spark, odd, model_dir).collect()}
    latest = {r[0]: r[1] for r in duck(odd, f"SELECT listing_id, last_scraped FROM ({listings_sql.LISTING_LATEST_SNAPSHOT})")[1]}
    checked = 0
    for r in scored.collect():
        if latest.get(r.listing_id) == r.last_scraped:
            a, b = r.prediction, batch[r.listing_id]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9)
            checked += 1
    assert checked >= len(batch)


def test_running_stream_picks_up_new_files(spark, odd, scratch):
    chunks = _chunks(f"{odd}/life_lines.parquet", 4)
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    _land(chunks[:2], src, 0)
    query = SL.run_life_max_stream(spark, src, out, ck, processing_time="1 second", max_files_per_trigger=1)
    try:
        query.processAllAvailable()
        _land(chunks[2:], src, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches(SL.current_life_max(spark, out), odd, life_sql.LIFE_EXPECTANCY_REPORT)


def test_compaction_keeps_results(spark, odd, scratch):
    chunks = _chunks(f"{odd}/book_lines.parquet", 4)
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    _land(chunks[:2], src, 0)
    SW.run_word_count_stream(spark, src, out, ck, top_k=None, max_files_per_trigger=1)
    assert SW.compact_word_counts(spark, out) == 1
    assert SW.compact_word_counts(spark, out) == 1  # a second call leaves the snapshot as it is
    _land(chunks[2:], src, 2)
    SW.run_word_count_stream(spark, src, out, ck, top_k=None, max_files_per_trigger=1)
    lines = os.path.join(scratch, "lines")
    os.makedirs(lines)
    os.symlink(f"{odd}/book_lines.parquet", os.path.join(lines, "book_lines.parquet"))
    assert_matches(SW.current_word_counts(spark, out), lines, books_sql.WORD_COUNTS)
    assert SW.compact_word_counts(spark, out) == 3
    assert_matches(SW.current_word_counts(spark, out), lines, books_sql.WORD_COUNTS)


def test_latest_merge_compaction(spark, odd, scratch):
    out, _ = _stream_in_two_runs(lambda s, o, c: SS.run_latest_merge_stream(spark, s, o, c, max_files_per_trigger=1),
                                 f"{odd}/listings.parquet", scratch)
    SS.compact_latest(spark, out)
    sql = f"SELECT * EXCLUDE (snapshots) FROM ({listings_sql.LISTING_LATEST_SNAPSHOT})"
    assert_matches(SS.current_latest(spark, out), odd, sql)
    SL_out, _ = _stream_in_two_runs(lambda s, o, c: SL.run_life_max_stream(spark, s, o, c, max_files_per_trigger=1),
                                    f"{odd}/life_lines.parquet", os.path.join(scratch, "life"))
    SL.compact_life_max(spark, SL_out)
    assert_matches(SL.current_life_max(spark, SL_out), odd, life_sql.LIFE_EXPECTANCY_REPORT)


def test_scoring_stream_scores_a_batch_in_one_scan_without_keeping_it(spark, odd, scratch, monkeypatch, capsys):
    model_dir = f"{scratch}/model"
    L.train_price_model(spark, L.latest_snapshots(spark.read.parquet(f"{odd}/listings.parquet")), model_dir)
    write = SS.C.write_batch
    monkeypatch.setattr(SS.C, "write_batch", lambda df, *where: (df.explain(), write(df, *where)))
    SS.run_scoring_stream(spark, L.load_price_model(model_dir), odd, f"{scratch}/out", f"{scratch}/checkpoint", table="listings.parquet", schema=None)
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "InMemory" not in plan and "Union" not in plan
    assert SS.scored_rows(spark, f"{scratch}/out").count() == spark.read.parquet(f"{odd}/listings.parquet").count()
