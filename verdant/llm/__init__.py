"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames. Python code runs inside Spark tasks on
Arrow batches cut by bytes, so a task's memory follows neither the number of rows nor
the length of the longest partition.

* ``repetition``     - quality rules with a suffix array over each text;
* ``simhash``        - near-duplicate groups by SimHash and covering bit masks;
* ``decontaminate``  - removal of benchmark passages with a suffix automaton;
* ``secret_scan``    - credentials found by patterns and by lexing assignments;
* ``packing``        - documents packed into training sequences;
* ``licenses``       - licence phrases and notices;
* ``chat``           - reply trees formatted as conversations;
* ``warc``           - Zstandard web archives, written and read;
* ``sharding``       - shards of near equal bytes over fixed virtual slots;
* ``token_counts``   - token counts of whole texts;
* ``alignment``      - tokens of two tokenizers aligned over each text;
* ``fingerprints``   - fingerprints by consistent weighted sampling of words;
* ``phrases``        - phrases that hold together, counted by fingerprints;
* ``queries``        - the jobs over a folder of Parquet tables.
"""
