"""Stopped runs resume to the result of one uninterrupted run."""

import os

import pytest

from quire.plans import loading, publish, updates


class Stop(Exception):
    pass


def _stop_after(monkeypatch, target, name, calls):
    original = getattr(target, name)
    count = {"n": 0}

    def wrapped(*args, **kwargs):
        count["n"] += 1
        if count["n"] > calls:
            raise Stop()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapped)


@pytest.mark.parametrize("writes_before_stop", [0, 2, 5])
def test_place_orders_resumes_after_a_stop(spark, data_root, scratch, monkeypatch,
                                           writes_before_stop):
    folder = os.path.join(data_root, "sf0.001")
    expected = sorted(updates.place_orders(spark, folder, as_of="2025-12-31").collect())
    location = os.path.join(scratch, "place")
    with monkeypatch.context() as m:
        _stop_after(m, publish.Output, "write", writes_before_stop)
        with pytest.raises(Stop):
            updates.place_orders(spark, folder, as_of="2025-12-31", location=location)
    assert publish.Output(spark, location).published() is None
    resumed = sorted(updates.place_orders(spark, folder, as_of="2025-12-31",
                                          location=location).collect())
    assert resumed == expected
    again = sorted(updates.restart_place_orders(spark, folder, as_of="2025-12-31",
                                                location=location).collect())
    assert again == expected


def test_feed_load_resumes_without_repeating_batches(spark, data_root, scratch, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    expected = sorted(loading.load_feed_stop_file(spark, folder).collect())
    location = os.path.join(scratch, "feed")
    loading.load_feed_run(spark, folder, location, "stop_file", max_batches=3)
    with monkeypatch.context() as m:
        _stop_after(m, loading, "write_text_atomically", 2)
        with pytest.raises(Stop):
            loading.load_feed_run(spark, folder, location, "stop_file")
    assert sorted(loading.committed_batches(spark, location)) == [0, 1, 2, 3, 4]
    markers = loading.load_feed_run(spark, folder, location, "stop_file")
    assert sorted(loading.load_outcomes(spark, markers).collect()) == expected
    books = loading.loaded_table(spark, markers, "book")
    assert books.count() == books.dropDuplicates(["isbn"]).count()
    assert sorted(loading.restart_feed_load(spark, folder, os.path.join(scratch, "f2"), 4)
                  .collect()) == expected
