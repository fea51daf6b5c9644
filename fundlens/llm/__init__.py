"""Preparing text for language-model training: operators over a table of documents
(``doc_id, text, lang, source, n_chars``) or conversations, and the jobs that run them."""
