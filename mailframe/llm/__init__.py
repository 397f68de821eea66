"""Operators that turn a table of documents into training data for language models.

Documents have an integer `doc_id` and a `text`; some operators also read `lang` and `source`.
Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and long text is never truncated.
- Duplicate rows get identical results and are not deduplicated.
- Ties are broken by the smaller id, then by a hash or the text, never by row order.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.

Nothing outside this package imports it.
"""
