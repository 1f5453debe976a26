"""Reports on customer returns (RMAs) and supplier returns."""
