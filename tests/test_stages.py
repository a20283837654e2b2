"""Stages that a job writes on the way are gone when it has ended."""

from __future__ import annotations

import os

import pytest

from shelfwise import context
from shelfwise.plans import books, catalogue


def stages(spark) -> set[str]:
    folder = os.path.join(context.checkpoint_dir(spark).removeprefix("file:"), "shelfwise-stages")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_stages_go_with_the_innermost_block_they_do_not_outlive(spark):
    before = stages(spark)
    with context.temporary_stages(spark):
        with context.temporary_stages(spark):
            first = context.materialize(spark.range(3), "first")
            second = context.materialize(first.where("id > 0"), "second", outlives=True)
        assert len(stages(spark) - before) == 1
        third = context.materialize(second, "third", outlives=True)
    assert len(stages(spark) - before) == 1
    assert third.count() == 2


def test_stages_go_after_an_error(spark):
    before = stages(spark)
    with pytest.raises(ValueError), context.temporary_stages(spark):
        context.materialize(spark.range(3))
        raise ValueError
    assert stages(spark) == before


@pytest.mark.parametrize("job", [catalogue.work_ids, catalogue.condition_onix, catalogue.elevate_related_products, books.book_metrics, books.onboard_publisher])
def test_jobs_leave_no_stages(spark, tiny_dir, job):
    before = stages(spark)
    result = job(spark, tiny_dir)
    assert stages(spark) == before
    result.collect()  # needs none of them
