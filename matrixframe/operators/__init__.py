"""DataFrame transformations.

Where an operator takes ``by``, those grouping columns identify independent matrices, all processed in one query plan.
"""
