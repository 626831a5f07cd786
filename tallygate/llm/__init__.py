"""Operators that turn raw documents into training data for language models.

Unless an operator says otherwise, `documents` is a DataFrame with an integer `doc_id` and a string
`text`, and these conventions apply:

- Null text is treated as an empty string. Text is never truncated.
- IDs may be null or duplicated. Every input row gets its own result.
- Other columns pass through, except that output columns replace input columns of the same name.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to `spark.checkpoint.dir`; `workspace.scratch_scope` removes them.
"""
