"""Test that a line is removed if and only if it is on too high a fraction of its site's pages."""

from collections import Counter

from tests.llm.corpus import (
    assert_preserves_columns,
    create_documents_df,
    make_edge_case_documents,
    collect_row_counts,
)
from tillhouse.llm.boilerplate import drop_boilerplate, extract_host

SCHEMA = "doc_id long, text string, source string"


def test_threshold_uses_page_frequency_per_site(spark):
    def make_site_rows(source, n_pages, n_pages_with_menu):
        texts = [
            f"own {n}" + "\n\n Menu\r\nMenu" * (n < n_pages_with_menu)
            for n in range(n_pages)
        ]
        return [(n, text, source) for n, text in enumerate(texts)]

    boilerplate_rows = make_site_rows("over", 10, 4) + make_site_rows(None, 3, 3)
    unchanged_rows = (
        make_site_rows("at the limit", 10, 3)
        + make_site_rows("too small", 2, 2)
        + make_site_rows("padded", 4, 3)
    )
    unchanged_rows += [(n, None, "padded") for n in range(6)]
    cleaned_df = drop_boilerplate(
        create_documents_df(spark, boilerplate_rows + unchanged_rows, SCHEMA),
        "source",
        0.3,
        3,
        "gone",
    )

    assert collect_row_counts(
        cleaned_df, "doc_id", "text", "source", "gone"
    ) == Counter(
        [
            (n, text.split("\n M")[0], source, text.count("Menu"))
            for n, text, source in boilerplate_rows
        ]
        + [(*row, 0) for row in unchanged_rows]
    )


def test_handles_edge_cases_and_skewed_site_without_broadcast_joins(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edge_case_rows = [
        (doc_id, text, "hot") for doc_id, text in make_edge_case_documents()
    ]
    skewed_rows = [
        (n, "Footer" if n % 2 else f"page {n}\nFooter", "hot") for n in range(300)
    ]
    docs = create_documents_df(spark, edge_case_rows + skewed_rows, SCHEMA)
    cleaned_df = drop_boilerplate(docs)

    assert_preserves_columns(cleaned_df, docs)
    assert collect_row_counts(cleaned_df, "doc_id", "text", "source") == Counter(
        edge_case_rows + [(n, "" if n % 2 else f"page {n}", "hot") for n in range(300)]
    )


def test_groups_pages_by_url_host(spark):
    urls = [
        "https://WWW.Example.com/a",
        "http://example.com:80/b",
        "http://example.org",
        "no url",
    ]
    pages_df = create_documents_df(
        spark, [(url, "Home\n" + url) for url in urls], "url string, text string"
    )
    cleaned_df = drop_boilerplate(
        pages_df, extract_host("url"), min_pages=2, count_as="gone"
    )
    assert collect_row_counts(cleaned_df, "url", "gone") == Counter(
        zip(urls, [1, 1, 0, 0], strict=True)
    )


def test_cleans_long_pages_that_are_mostly_boilerplate(spark):
    listing = "\n".join(f"entry {n}" for n in range(60_000))
    rows = [(n, f"top {n}\n{listing}\nentry 7\nend {n}", "mirror") for n in range(5)]
    cleaned_df = drop_boilerplate(
        create_documents_df(spark, rows, SCHEMA), count_as="gone"
    )
    assert collect_row_counts(cleaned_df, "text", "gone") == Counter(
        (f"top {n}\nend {n}", 60_001) for n in range(5)
    )
