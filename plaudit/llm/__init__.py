"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (`doc_id`, `text`, plus `lang` or `source` where documented) or web pages
(`page_id`, `url`, `html`). The `jobs` module runs each operator on a data directory. Nothing else in the library
depends on this package.
"""
