FROM folder_list
