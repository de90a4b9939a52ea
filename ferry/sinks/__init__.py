"""Writers: versioned destination tables, routed landings and message logs."""
