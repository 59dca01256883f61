"""Jobs: compositions of sources and operators, one function per job."""
