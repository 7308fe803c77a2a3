"""Structured Streaming versions of the running counts.

Each job reads a stream (report lines in load order, portal responses in
fetch order), keeps its progress in the checkpoint folder, and writes what each
micro-batch adds or changes below an output folder; readers put the batches
together.  A batch therefore costs as much as its own rows, however many came
before.  Restarting from the checkpoint resumes exactly where the stream
stopped, and results do not depend on arrival order or batch sizes.
"""
