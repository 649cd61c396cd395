"""The feed of a merge leads from the input tables to the published ones, and back."""

import datetime as dt
from collections import Counter

import pytest

from builders import merge_tables, write
from martkit.operators import merge as M
from martkit.plans import merge as P
from martkit.sources.storage import is_published, job_folder


@pytest.fixture()
def folder(spark, tmp_path):
    """Salespeople 1 and 3 are merged into 2; invented stores and email addresses."""
    folder = merge_tables(spark, str(tmp_path), requests=[(1, 1, 2, 2), (2, 3, 2, 2)])
    seed = ("seed", dt.datetime(2020, 1, 1, 3, 4, 5, 678901))
    write(spark, folder, "store", [(1, 1, *seed), (2, 2, *seed), (3, None, *seed)],
          "StoreID long, SalesPersonID long, rowguid string, ModifiedDate timestamp_ntz")
    write(spark, folder, "email_address", [(1, 1, 'a"\\\n é'), (1, 2, None), (2, 3, "b"), (7, 4, "")],
          "BusinessEntityID long, EmailAddressID long, EmailAddress string")
    return folder


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_link_of_a_merged_person_blocks_publishing(spark, folder, monkeypatch):
    kept = M.next_links
    monkeypatch.setattr(M, "next_links", lambda links, applied, new, stamp: kept(links, applied.limit(0), new, stamp))
    monkeypatch.setattr(M, "next_address", lambda address, *_: address)
    with pytest.raises(P.DanglingReferencesError, match="business_entity_address_of_merged_source"):
        P.merge_sales_people(spark, folder)
    run = P.MergeRun(spark, folder)
    assert not is_published(spark, job_folder(spark, "merge_sales_people", run.run_id))
