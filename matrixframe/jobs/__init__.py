"""End-to-end jobs that read input paths and write an output directory.

The output directory must not already exist, and is published only when the job completes. It contains ``result`` and,
depending on the job, a ``report`` on the inputs and a ``quarantine`` of malformed lines. An input directory with
``job_id=<n>`` partitions holds multiple independent inputs; they run in one query plan, with failures isolated per input.
"""
