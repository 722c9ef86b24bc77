"""Structured Streaming jobs that update warehouse tables as rows arrive.

Each job takes a streaming DataFrame and a warehouse and returns the running query. Progress and state are
checkpointed in the warehouse, so calling a job again resumes it. If `every` sets a trigger interval, such as
"1 minute", the job runs until stopped; otherwise it processes the available data and terminates.

No job sets a watermark, because lines can arrive up to a month late and must still be included.
"""
