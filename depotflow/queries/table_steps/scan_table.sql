SELECT busid, starttime FROM stored_runtimes
