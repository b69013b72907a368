SELECT * FROM runtimes_after_load
