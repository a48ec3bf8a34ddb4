SELECT species, cell FROM spc WHERE grid_id = 1
