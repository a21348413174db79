"""Preparing text corpora for language-model training, as Spark jobs over a table of documents.

Every operator takes a DataFrame with a text column (and ``doc_id``) and returns a DataFrame. Text
work runs inside tasks on Arrow batches; grouping, joining and ordering are left to Spark.
"""
