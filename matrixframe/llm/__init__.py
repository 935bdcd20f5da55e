"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* null text is treated as empty, and null ids sort last;
* a *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return;
* other columns may have any name, but a result column overwrites an input column of the same name;
* an empty corpus produces an empty result with the usual schema;
* each text is processed whole, so the longest must fit in the memory of a single task;
* the corpus may be evaluated more than once, so it must be deterministic.
"""
