"""The declared schemas of all input tables."""

PAGE_COLUMNS = (
    "page_id",
    "source_system",
    "source_url",
    "title",
    "markdown_content",
    "plain_text_content",
    "updated_at",
    "content_hash",
)
PAGE_SCHEMA = ", ".join(f"{column} string" for column in PAGE_COLUMNS)

TABLE_SCHEMAS = {
    "sources": (
        "source_name string, kind string, allowed_domains array<string>, start_urls array<string>, "
        "content_selectors array<string>, title_selector string, updated_meta_names array<string>, "
        "exclude_url_prefixes array<string>, link_selectors array<string>"
    ),
    "responses": (
        "fetch_id bigint, fetched_at timestamp, host string, url string, status int, content_type string, "
        "location_header string, body string"
    ),
    "source_configs": "config_id bigint, config_text string",
    "markdown_drafts": "draft_id bigint, raw_title string, raw_markdown string",
    "corpus": PAGE_SCHEMA,
    "nightly_pages": f"build_id bigint, built_at timestamp, {PAGE_SCHEMA}",
    "build_manifests": "build_id bigint, dataset_path string, manifest_text string",
    "search_queries": "query_id bigint, query_text string, k int, source_filter string",
    "tool_calls": "call_id bigint, called_at timestamp, session_id bigint, tool string, arguments string",
    "relevance_labels": "query_id bigint, page_id string, grade int, held_out boolean",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the flat schemas above."""
    return [column.split()[0] for column in schema.split(", ")]
