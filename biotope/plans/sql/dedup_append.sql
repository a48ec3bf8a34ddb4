SELECT record_id, batch_no, loaded_at, updated_on, species FROM occ
