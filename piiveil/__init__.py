"""Find and mask personal data (e-mail addresses, telephone numbers) in large
collections of tables, with Spark DataFrame operations only.

Two workflows:

* discovery - list tables and columns, sample distinct values for reviewers,
  suggest labels from pattern hits, validate reviewers' answers and keep a
  resumable column inventory;
* masking - run declarative masking rules that pick rows through joins and
  filters, preview them in a dry run, or overwrite chosen columns and publish
  the masked tables to new locations.
"""

__version__ = "0.1.0"
