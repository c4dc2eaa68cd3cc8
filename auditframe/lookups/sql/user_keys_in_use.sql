SELECT source_table, spelling FROM {{controls/user_key_mentions}}
