"""Operators that prepare a large text corpus for training language models.

Each module holds one operator over any table with a text column, and the job
``(spark, base_dir) -> DataFrame`` that applies it to the stored tables:

* ``near_duplicates``    -- groups of documents whose word-shingle sets are at least 80% alike
* ``language``           -- the language of a text, by compression against known languages
* ``quality``            -- rule failures per document and per host
* ``sharding``           -- shards of near-equal bytes over fixed virtual slots
* ``decontamination``    -- document words that repeat a benchmark's passages
* ``token_counts``       -- tokens per document by a compiled finite-state tokenizer
* ``licences``           -- licence notices, inherited down a folder tree
* ``repeated_passages``  -- long byte strings that occur more than once in the corpus
* ``mixing``             -- copies per document that bring each source to its target weight
* ``toxicity``           -- abusive terms, misspelt ones included, scored in their context
* ``merkle_manifest``    -- digests that prove which rows a dataset holds
* ``simhash``            -- groups of documents whose 64-bit fingerprints differ in a few bits
* ``fill_in_middle``     -- texts cut and reordered for training a model to fill in their middle
"""
