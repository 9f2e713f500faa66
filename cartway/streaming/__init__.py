"""Structured Streaming jobs that update results incrementally.

Lines can arrive weeks late and must still be counted, so no job uses a watermark. Each micro-batch
writes its own version of the job's stored tables and reads only earlier versions. Replaying a batch
after a restart is therefore idempotent: no rows are lost or duplicated.

A job processes all available input and then returns. Calling it again with the same
folder resumes from its checkpoint.
"""
