"""Text preparation for LLM training: filter, deduplicate, mix, tokenise, score and archive.

Operators take a DataFrame of documents (``doc_id``, ``text``, ``lang``, ``source``) or pages
(``page_id``, ``url``, ``html``) and require only the columns they reference. All of them handle
edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- Ids may be missing or duplicated: every input row is treated as a separate document.
- Extra columns pass through unchanged regardless of name, except that an output column overwrites
  an input column with the same name.
- An empty DataFrame produces an empty result with the usual schema.

Nothing else in barloom depends on this subpackage.
"""
