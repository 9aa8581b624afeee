"""Main texts of pages that name their parts in unfamiliar ways.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from geoprice.llm import html

TEXT = " ".join(["The quick brown fox jumps over the lazy dog near the river bank, and it runs on."] * 3)


@pytest.fixture(scope="module")
def model():
    words = TEXT.split()
    return html.fit([" ".join((words * 9)[i : i + n]) for i in range(9) for n in (2, 5, 17, 30, 60)])


def test_unfamiliar_class_names(model):
    page = (
        f"<html><body><div class=k><a href=a>Home</a> <a href=b>News</a></div><div class=q7><p>{TEXT}</p><p>{TEXT} {TEXT}</p><p>{TEXT}</p></div>"
        "<div class=z>Copyright 2020 Acme</div></body></html>"
    )
    assert model.extract([page]) == [f"{TEXT}\n{TEXT} {TEXT}\n{TEXT}"]


def test_a_sidebar_known_by_its_id_alone(model):
    page = f"<html><body><div id='left'><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul></div><article><p>{TEXT}</p><p>{TEXT}</p></article></body></html>"
    assert model.extract([page]) == [f"{TEXT}\n{TEXT}"]


def test_an_unclosed_tag_takes_no_longer():
    begin = time.process_time()
    assert html.blocks("<p>a</p><" + "a" * 100_000)[0][1] == "a"
    assert time.process_time() - begin < 1


def test_training_pages_are_chosen_once_however_often_stored(spark):
    pages = spark.createDataFrame([(i, f"<article><p>{TEXT} {i % 3}</p></article>") for i in range(60)] + [(99, None)], "page_id long, html string")
    assert html.train(pages, rows=2).decide.shape == (25,)
