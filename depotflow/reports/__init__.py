"""Reports on the loaded tables and audits of the raw inputs. Each takes and returns DataFrames."""
