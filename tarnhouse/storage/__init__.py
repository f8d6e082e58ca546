"""Named tables and views in the raw, conformed and modeled layers."""
