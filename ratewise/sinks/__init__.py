"""Writers: delimited export, routed outputs, collector store, findings tables."""
